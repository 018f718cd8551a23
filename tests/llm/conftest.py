"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from meterbook.llm import lookup
from meterbook.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    """The directory of a sample dataset with enough documents for training."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that runs the production tokenizer on unchunked text to get token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with broadcast lookup joins, then with shuffle joins forced."""
    if request.param == "shuffled":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
