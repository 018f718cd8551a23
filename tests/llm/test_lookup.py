"""Test that salted lookups match unsalted joins and distribute hot keys evenly."""

import pytest

from meterbook.llm import lookup
from meterbook.llm.lookup import Lookup
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def names(spark) -> Lookup:
    """Return a lookup with keys 0 to 29, duplicates of the first ten, and one null key."""
    return Lookup(
        spark.range(41).selectExpr("IF(id < 40, id % 30, NULL) AS k", "id AS name"), "k"
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: half have key 0, and the rest span fifty keys, including null."""
    return spark.range(3200).selectExpr(
        "id", "IF(id < 1600, 0, nullif(1 + id % 50, 50)) AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(names, rows, how, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    actual_df = names.join(rows, how, spread_by="id")
    expected_df = rows.join(names.table, "k", how)
    assert (actual_df.columns, collect_sorted_rows(actual_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_hot_key_is_salted_evenly_and_other_keys_are_not_replicated(spark, names, rows):
    n_splits = lookup._SHARES_PER_CORE * spark.sparkContext.defaultParallelism

    salted_df, replicated_df = names._salted(rows, "id")

    assert max(collect_sorted_rows(salted_df.groupBy("k", "salt").count(), "count")) < (
        1.3 * 3200 / n_splits,
    )
    assert collect_sorted_rows(replicated_df.filter("salt > 0"), "k") == [(0,)] * 2 * (
        n_splits // 2 - 1
    )


def test_empty_input_does_not_replicate_lookup_rows(names, rows):
    salted_df, replicated_df = names._salted(rows.limit(0), "id")
    assert (salted_df.count(), replicated_df.count()) == (0, 41)
