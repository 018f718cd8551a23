"""Test secret scanning against a Python regex reference. All credentials and hosts are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest

from meterbook.llm import queries
from meterbook.llm.secret_scan import scan_secrets
from tests.llm.texts import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "Made/Up0" * 5


def compute_expected_result(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(rule_index == i for _, rule_index, _ in spans) for i in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


def collect_detected_secrets(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = scan_secrets(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [
        [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans]
        for row in rows
    ]


def test_strong_secret_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "😀",
        "é",
        "12345",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "0123456789ab", "x"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n % 70))) for n in range(1500)]
    rows += [
        *EDGE_CASE_ROWS,
        *[(None, "token=abcdef")] * 2,
        (5, "secret=token: abcdefg"),
    ]
    rows += [(6, f"ApiKey'{' ' * n_spaces}:abcdef") for n_spaces in range(5)]
    rows.append((99, "😀 token = 'abc123' " * 20_000))
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = queries.secret_scan(spark, str(tmp_path)).drop("spans")

    expected = [compute_expected_result(*row[:2]) for row in rows]
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)
    assert all(
        sum(row[count_index] > 0 for row in expected) > 5 for count_index in (1, 2, 3)
    )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = {
        "😀 Token = 'abcdef'": "assign:2:17",
        "password = 'abcde'": "",
        f"api_key:{'0a' * 12}": "assign:0:32,hex:8:32",
        f"secret={FAKE_ACCESS_KEY_ID}": "assign:0:27,access:7:27",
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = queries.secret_scan(spark, str(tmp_path))

    assert collect_sorted_rows(result_df, "doc_id", "spans", "base_sha256") == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(cases.values())
    ]


@pytest.mark.usefixtures("either_join")
def test_weak_matches_are_reported_only_with_a_corroborating_match(spark):
    cases = {
        f"checksum {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "pwd=abc": [],
        "user=ada host=db.invalid https://docs.invalid/": [],
        "DB_USER=ada\nDB_PASS=abc": [("account", "ada"), ("password", "abc")],
        "user=ada\n \npwd=abc": [],
        "user=ada\n[other]\npwd=abc": [],
        "host: db.invalid:5432 token=abcdefg": [
            ("host", "db.invalid:5432"),
            ("assign", "token=abcdefg"),
        ],
        "sql://ada:abc@db.invalid/main": [
            ("url_user", "ada"),
            ("url_password", "abc"),
            ("url_host", "db.invalid"),
        ],
    }
    assert collect_detected_secrets(spark, list(cases)) == list(cases.values())


def test_matches_in_same_scope_are_linked_regardless_of_distance(spark):
    # These credentials are fake test data.
    filler = "remark\n" * 2000
    access_match = ("access", FAKE_ACCESS_KEY_ID)
    key_match = ("key", FAKE_SECRET_KEY)
    cases = {
        f"{FAKE_ACCESS_KEY_ID}\nsession {'z' * 400}\n{FAKE_SECRET_KEY}": [
            access_match,
            key_match,
        ],
        f"{FAKE_SECRET_KEY}\n{filler}{FAKE_ACCESS_KEY_ID}\n{filler}{FAKE_SECRET_KEY}": [
            key_match,
            access_match,
            key_match,
        ],
        f"{FAKE_ACCESS_KEY_ID}\n{filler}\n{FAKE_SECRET_KEY}": [access_match],
        f"{FAKE_SECRET_KEY}\n{filler}pwd=abc": [],
        f"user=ada\n{filler}host=db.invalid": [],
        f"user={FAKE_SECRET_KEY}": [],
    }
    assert collect_detected_secrets(spark, list(cases)) == list(cases.values())


def test_proximity_threshold_is_exact_at_any_offset(spark):
    layouts = [(offset, gap) for offset in range(25) for gap in (10, 11)]
    texts = [
        f"{' ' * offset}{FAKE_SECRET_KEY}{' ' * gap}{FAKE_ACCESS_KEY_ID}{' ' * gap}{FAKE_SECRET_KEY}"
        for offset, gap in layouts
    ]
    counts = list(map(len, collect_detected_secrets(spark, texts, reach=10)))
    assert counts == [3 if gap == 10 else 1 for _, gap in layouts]


def test_empty_input_produces_empty_output(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
