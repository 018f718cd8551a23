"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka ki ko sa su ta to na ni ru".split(),
    "south": "bel mon dor ville eau ré que lé pré jour".split(),
    "east": "да ни ко ст во ра ли ме жу ча".split(),
}
# Output and intermediate column names used by the transformations under test.
CLASHING_NAMES = """key document row verdict score lang_pred n_tokens n_words kept x cohort fit salt
    fingerprint digest digests dropped label host page part spans window windows ids""".split()

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: int, words: int = 120, language: str = "north") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        sentence_length = min(words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= sentence_length
    return "".join(sentences).strip()


def documents(spark: SparkSession, rows: Iterable[str | tuple | None]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples or texts (ids from 0)."""
    normalized_rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        {"lang": "north", "source": "web"} | dict(zip(_DOCUMENT_SCHEMA.names, row))
        for row in normalized_rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with output and intermediate names, plus one with a dotted name."""
    return df.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b"], lit("in the way")))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "north", None),
    (3, " \t\r\n\x0b\x0c\n", None, "web"),
    (4, "42 ?!"),
    (5, prose(5)),
    (5, prose(5)),
    (5, prose(6)),
    (None, prose(7)),
    (None, prose(8, language="east"), "east"),
    (-(2**63), "İSTANBUL ǅ ß x\xa0y\x85 😀 東京 é \x00 <|endoftext|>\r\n"),
    (2**63 - 1, prose(9, 60_000)),
    (10, "x" * 40_000),
]
