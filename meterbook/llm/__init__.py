"""Operators that turn raw documents and web pages into training data.

Document DataFrames have an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as an empty string, and a null id is treated as a regular id.
- Text is never truncated, regardless of length.
- Every input row gets a result: duplicates get identical results, and empty input yields no rows.
- Extra columns don't affect an operator. If it passes them through, any that share a name with an
  output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
