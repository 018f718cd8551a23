"""Tests for table storage: atomic writes, concurrent writers and partition pruning."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterbook.operators.frames import literal_frame
from meterbook.schema import to_ddl
from meterbook.session import run_concurrently, get_checkpoint_dir
from meterbook.sinks import table as table_module
from meterbook.sinks.files import Folder
from meterbook.sinks.summaries import refresh_summary
from meterbook.sinks.table import Seed, Table
from meterbook.sinks.versions import Version, VersionLog
from tests.support import collect_sorted_rows, stopped_before

COLUMN_TYPES = {"day": "string", "amount": "bigint"}


@pytest.fixture
def amounts(spark):
    return lambda *rows: literal_frame(spark, rows, COLUMN_TYPES)


@pytest.fixture
def open_table(spark, tmp_path):
    def make_table(name: str = "amounts", seed: Seed | None = None) -> Table:
        return Table(
            spark, str(tmp_path / name), to_ddl(COLUMN_TYPES), col("day"), seed
        )

    return make_table


def double_amounts_for_day(day: str):
    return lambda df: df.withColumn("amount", expr(f"IF(day = '{day}', 2, 1) * amount"))


def test_interrupted_write_is_invisible_and_readers_keep_their_snapshot(
    open_table, amounts
):
    table = open_table(seed=Seed(amounts(("a", 1))))
    table.create()
    snapshot_df = table.read()

    with stopped_before("amounts"):
        table.rewrite(double_amounts_for_day("a"))
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
    table.rewrite(double_amounts_for_day("a"))

    assert collect_sorted_rows(open_table().read()) == [("a", 2)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_rewrite_replaces_only_target_partition_even_in_small_table(
    open_table, amounts
):
    table = open_table()
    table.append(amounts(("a", 1), ("b", 2)))
    table.append(amounts(("b", 3), ("c", 4)))
    table.rewrite(double_amounts_for_day("a"), {"a": 0})
    other_partition_files = set(table.read(["a", "c"]).inputFiles())

    table.rewrite(double_amounts_for_day("b"), {"b": 0})

    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 4), ("b", 6), ("c", 4)]
    assert (
        set(table.read().inputFiles()) - set(table.read(["b"]).inputFiles())
        == other_partition_files
    )


@pytest.mark.parametrize(
    ("rival", "attempts", "expected"),
    [(("a", 5), 2, [("a", 2), ("a", 10)]), (("b", 5), 1, [("a", 2), ("b", 5)])],
)
def test_rewrite_retries_only_on_partition_conflict(
    open_table, amounts, rival, attempts, expected
):
    table, calls = open_table(), []
    table.append(amounts(("a", 1)))

    def transform_with_concurrent_append(existing_df):
        if not calls:
            open_table().append(amounts(rival))
        calls.append(existing_df)
        return double_amounts_for_day("a")(existing_df)

    table.rewrite(transform_with_concurrent_append, {"a": 0})

    assert (len(calls), collect_sorted_rows(table.read())) == (attempts, expected)


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    logs = [VersionLog(Folder(spark, str(tmp_path))) for _ in range(8)]
    for version_number in range(1, 6):
        candidates = [
            Version(version_number, marks={"writer": writer})
            for writer in range(len(logs))
        ]
        committed = run_concurrently(
            spark, *map(partial, (log.publish for log in logs), candidates)
        )
        assert committed.count(True) == 1
        assert (
            VersionLog(Folder(spark, str(tmp_path))).latest()
            == candidates[committed.index(True)]
        )


def test_appends_skip_existing_keys_and_are_compacted(open_table, amounts, monkeypatch):
    monkeypatch.setattr(table_module, "_COMPACT_ABOVE_FOLDERS", 2)
    table = open_table()
    for amount in range(1, 5):
        table.append(amounts(("a", 0), ("a", amount)), key="amount")

    assert collect_sorted_rows(table.read(), "amount") == [
        (amount,) for amount in range(5)
    ]
    assert len(table.version().folders) == 1
    assert len(table.superseded_folders(keep_versions=1)) == 3
    assert table.superseded_folders(keep_versions=2) == []


def test_uncommitted_write_is_superseded_only_after_grace_period(
    open_table, amounts, tmp_path
):
    with stopped_before("amounts"):
        open_table().append(amounts(("a", 1)))
    expired_dir = tmp_path / "amounts/data/20200101-made-up"
    expired_dir.mkdir()
    assert open_table().superseded_folders(keep_versions=1) == [str(expired_dir)]


def test_summary_refreshes_only_changed_partitions(open_table, amounts):
    source, summary = open_table(), open_table("sums")

    def refresh() -> None:
        refresh_summary(
            summary,
            source,
            lambda df: df.groupBy("day").agg(F.sum("amount").alias("amount")),
        )

    source.append(amounts(("a", 1), ("b", 2), ("c", 3)))
    refresh()
    source.append(amounts(("a", 10)))
    with stopped_before("sums"):
        refresh()
    source.rewrite(lambda df: df.filter("day <> 'b'"), {"b": 0})
    refresh()

    assert collect_sorted_rows(summary.read()) == [("a", 11), ("c", 3)]
    assert summary.version().changed_in == {"a": 2, "b": 2, "c": 1}


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
