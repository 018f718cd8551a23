"""Tests for replacement upserts, the fact table migration and the write log jobs."""

import random
from collections import Counter
from unittest import mock

import pytest

from meterbook import TimeRange, Workspace
from meterbook.functions.clock import DAY, HOUR, QUARTER_HOUR
from meterbook.plans import costs, quality, writes
from meterbook.schema import USAGE_COLUMNS, USAGE_KEY
from meterbook.sinks import facts as fact_sink
from tests.builders import (
    HORIZON,
    NOW,
    YESTERDAY,
    at,
    mark,
    stored,
    make_status_row,
    write,
)
from tests.support import collect_sorted_rows, stopped_before


def generate_random_write_log(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate existing rows and writes over a few keys; one hot key gets about half the writes."""
    rng = random.Random(seed)

    def generate_fields() -> dict:
        key = {
            "start": YESTERDAY - rng.randrange(3) * DAY,
            "source_system": rng.choice(["litellm", "openai_api", "subscription"]),
            "user_id": rng.choice([None, "", "ada"]),
        }
        values = {
            "input_tokens": rng.choice([None, 0, 1]),
            "granularity": rng.choice(["hour"] * 9 + ["week"]),
        }
        return rng.choice([key, {"user_id": None}]) | values

    existing_rows = [
        stored(row_id, **generate_fields() | {"granularity": "hour"})
        for row_id in range(20)
    ]
    write_log = [
        write(write_id, batch_id=write_id % 7, **generate_fields())
        for write_id in range(400)
    ]
    return existing_rows, rng.sample(write_log, len(write_log))


def apply_writes_sequentially(
    existing_rows: list[dict], write_log: list[dict]
) -> tuple[Counter, Counter]:
    """Apply writes in ID order and return the final usage rows and per-batch outcome counts."""

    def get_values(row: dict, columns: tuple) -> tuple:
        return tuple(row.get(name) for name in columns)

    rows_by_key = {
        get_values(row, USAGE_KEY): get_values(row, USAGE_COLUMNS)
        for row in existing_rows
    }
    outcomes = Counter()
    for row in sorted(write_log, key=lambda row: row["write_id"]):
        key = get_values(row, USAGE_KEY)
        values = get_values(row, USAGE_COLUMNS)
        if row["granularity"] == "week":
            outcome = "rejected"
        else:
            outcome = {None: "inserted", values: "replayed"}.get(
                rows_by_key.get(key), "changed"
            )
            rows_by_key[key] = values
        outcomes[row["batch_id"], outcome] += 1
    return Counter(rows_by_key.values()), outcomes


def test_upsert_overwrites_values_with_nulls_and_preserves_created_at(
    spark, landing, settings
):
    data_dir = landing.add(
        token_usage=[stored(1, user_id=None), stored(2, user_id="")],
        usage_writes=[
            write(1, user_id=None, input_tokens=None),
            write(2, user_id=None, provider=None, measurement_basis="guess"),
            write(3, user_id="new"),
        ],
    )
    facts_df = writes.usage_upsert(spark, data_dir, settings)
    assert collect_sorted_rows(
        facts_df, "user_id", "input_tokens", "created_at", "updated_at"
    ) == [
        ("", 100, YESTERDAY, YESTERDAY),
        ("new", 100, NOW, NOW),
        (None, None, YESTERDAY, NOW),
    ]
    assert collect_sorted_rows(
        Workspace(spark, data_dir, settings).quarantine.read(), "input_id", "reason"
    ) == [(2, "provider missing, measurement_basis not_allowed")]


@pytest.mark.parametrize(
    "job", [writes.usage_upsert, writes.concurrent_collector_upserts]
)
def test_set_based_merges_match_sequential_writes(spark, landing, settings, job):
    existing_rows, write_log = generate_random_write_log(1)
    data_dir = landing.add(token_usage=existing_rows, usage_writes=write_log)
    expected, _ = apply_writes_sequentially(existing_rows, write_log)
    keys_per_run = []
    for _ in range(2):
        assert (
            Counter(collect_sorted_rows(job(spark, data_dir, settings), *USAGE_COLUMNS))
            == expected
        )
        keys_per_run.append(
            collect_sorted_rows(
                Workspace(spark, data_dir, settings).usage(), "id", *USAGE_KEY
            )
        )
    assert keys_per_run[0] == keys_per_run[1]
    assert len({row[0] for row in keys_per_run[0]}) == expected.total()


def test_concurrent_collectors_merge_once_per_source(spark, landing, settings):
    sources = ["litellm", "openai_api", "lab"]
    data_dir = landing.add(
        token_usage=[
            stored(n, source_system=name) for n, name in enumerate([*sources, "manual"])
        ],
        usage_writes=[
            write(n, source_system=name, cost_usd=2) for n, name in enumerate(sources)
        ],
    )
    table = Workspace(spark, data_dir, settings).facts
    table.create()
    original_files = set(table.read().inputFiles())
    merge_spy = mock.Mock(wraps=fact_sink.replace_few_rows)

    with mock.patch.object(fact_sink, "replace_few_rows", merge_spy):
        merged_df = writes.concurrent_collector_upserts(spark, data_dir, settings)

    assert merge_spy.call_count == 3
    assert collect_sorted_rows(merged_df, "cost_usd") == [(1,), (2,), (2,), (2,)]
    [unchanged_file] = original_files & set(merged_df.inputFiles())
    assert "part=2024-03-14_manual" in unchanged_file


def test_batch_counts_with_hot_key_match_sequential_writes(spark, landing):
    existing_rows, write_log = generate_random_write_log(2)
    counts_df = writes.upsert_batch_counts(
        spark, landing.add(token_usage=existing_rows, usage_writes=write_log)
    )
    outcomes_df = counts_df.drop("writes").unpivot("batch_id", None, "outcome", "count")
    actual = Counter(
        {
            (batch, outcome): count
            for batch, outcome, count in collect_sorted_rows(outcomes_df)
        }
    )
    assert actual == apply_writes_sequentially(existing_rows, write_log)[1]


def test_migration_is_atomic_and_archives_removed_duplicates(spark, landing, settings):
    data_dir = landing.add(
        token_usage=[
            stored(1, input_tokens=1),
            stored(2, input_tokens=2),
            stored(3, "11:00"),
        ],
        rollup_watermark=[mark(None, "10:07", notes="as it was")],
        watchdog_status=[make_status_row("lab", "paused")],
    )
    workspace = Workspace(spark, data_dir, settings)
    with stopped_before("token_usage"):
        writes.fact_table_migration(spark, data_dir, settings)
    assert not workspace.facts.exists()
    assert not quality.verification_run(spark, data_dir, settings).first().passed

    for _ in range(2):
        facts_df = writes.fact_table_migration(spark, data_dir, settings)

    assert collect_sorted_rows(facts_df, "input_tokens") == [(2,), (100,)]
    assert workspace.facts.version().number == 1
    assert collect_sorted_rows(workspace.table("removed_duplicates").read(), "id") == [
        (1,)
    ]
    for name in ("rollup_watermark", "watchdog_status"):
        assert collect_sorted_rows(workspace.table(name).read()) == collect_sorted_rows(
            workspace.read(name)
        )
    assert quality.verification_run(spark, data_dir, settings).first().passed


def test_reports_read_warehouse_with_partition_pruning(spark, landing, settings):
    flat_plan = {"source_system": "subscription", "provider": "flat"}
    existing_rows = [
        stored(1, "2024-02-01 10:00"),
        stored(2, "2024-02-14", **flat_plan),
    ]
    write_log = [write(1, cost_usd=5), write(2, "2024-03-14", cost_usd=20, **flat_plan)]
    data_dir = landing.add(token_usage=existing_rows, usage_writes=write_log)
    writes.usage_upsert(spark, data_dir, settings)

    report_df = costs.cost_by_provider(
        spark, data_dir, settings, TimeRange(YESTERDAY, HORIZON)
    )

    assert collect_sorted_rows(report_df, "provider", "total_cost_usd") == [
        ("acme", 5),
        ("flat", 20),
    ]
    scanned_partitions = {path.split("/")[-2] for path in report_df.inputFiles()}
    assert scanned_partitions == {
        "part=2024-03-14_litellm",
        "part=2024-03_subscription",
    }


def test_daily_summary_drops_group_emptied_by_upsert(spark, landing):
    data_dir = landing.add(
        token_usage=[stored(1), stored(2, YESTERDAY - HOUR)],
        usage_writes=[write(1, provider="other", input_tokens=7)],
    )
    summary_df = writes.daily_summary_refresh(spark, data_dir)
    assert collect_sorted_rows(
        summary_df.selectExpr("day(usage_date)", "provider", "input_tokens")
    ) == [
        (13, "acme", 100),
        (14, "other", 7),
    ]


@pytest.mark.parametrize("table", ["token_usage", "token_usage_copy"])
def test_cleanup_deletes_and_archives_only_recent_offgrid_rows(
    spark, landing, settings, table
):
    rows = [
        stored(1, "10:07", QUARTER_HOUR, created_at=NOW),
        stored(2, "10:15:30", QUARTER_HOUR, created_at=NOW),
        stored(3, "10:22", QUARTER_HOUR),
        stored(4, "10:37", QUARTER_HOUR, created_at=NOW, source_system="manual"),
    ]
    data_dir = landing.add(token_usage=rows)
    workspace = Workspace(spark, data_dir, settings)
    if table == "token_usage":
        workspace.facts.create()

    deleted_dfs = [writes.offgrid_cleanup(spark, data_dir, settings) for _ in range(2)]

    assert [collect_sorted_rows(df, "window_start") for df in deleted_dfs] == [
        [(at("10:07"),)],
        [],
    ]
    assert collect_sorted_rows(
        workspace.table("deleted_rows").read(), "window_start"
    ) == [(at("10:07"),)]
    remaining = [(row["window_start"],) for row in rows[1:]]
    assert (
        collect_sorted_rows(workspace.table(table).read(), "window_start") == remaining
    )
    assert collect_sorted_rows(workspace.usage(), "window_start") == remaining
    assert (
        collect_sorted_rows(
            writes.fact_table_migration(spark, data_dir, settings), "window_start"
        )
        == remaining
    )
    assert writes.offgrid_cleanup(spark, data_dir, settings).count() == 0


def test_validation_routes_every_write_to_valid_or_invalid_table(
    spark, landing, settings
):
    write_log = [
        write(1, model="", input_tokens=-1),
        write(2, model=None, granularity="Day"),
    ]
    data_dir = landing.add(usage_writes=write_log)
    violations_df = writes.write_validation(spark, data_dir, settings)
    workspace = Workspace(spark, data_dir, settings)
    assert collect_sorted_rows(
        violations_df, "column_name", "problem", "bad_value"
    ) == [
        ("granularity", "not_allowed", "Day"),
        ("model", "missing", None),
    ]
    assert collect_sorted_rows(workspace.table("valid_writes").read(), "write_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        workspace.table("invalid_writes").read(), "write_id"
    ) == [(2,)]
