"""Counts tokens per document without returning the token ids from the Arrow UDF."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterbook.llm.arrow import slice_by_bytes, apply_batch_udf
from meterbook.llm.encoder import BATCH_BYTES, Encoder, Vocabulary


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``: the number of ids the tokenizer's library produces for the full ``text``.

    No special tokens are added, and any that appear in a text get the library's default handling.
    There is no shuffle. Texts are split at safe boundaries and encoded in batches of about
    ``batch_bytes``, so a very long text needs little more memory than its own size.

    Null and empty texts have 0 tokens. All rows (including duplicates) and columns are preserved,
    except that an existing ``n_tokens`` is overwritten. Empty input gives empty output.
    """
    vocabulary = Vocabulary.read(tokenizer_path)

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(vocabulary)

        def count_batch(texts: pa.Array) -> pa.Array:
            token_counts = np.zeros(len(texts), np.int64)
            for batch_slice in slice_by_bytes(texts, batch_bytes):
                token_counts[batch_slice] = encoder.lengths(texts[batch_slice])
            return pa.array(token_counts)

        return count_batch

    return docs.withColumn(
        "n_tokens", apply_batch_udf("text", make_counter, pa.int64())
    )
