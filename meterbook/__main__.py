"""CLI entry point for ``python -m meterbook`` and ``spark-submit``."""

import sys

from meterbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
