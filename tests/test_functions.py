"""Test column expressions against known examples and the Python standard library."""

import csv
import io
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, repeat, transform

from meterbook import Settings
from meterbook.functions import clock, models, numbers, text
from meterbook.operators.frames import literal_frame
from tests.builders import at
from tests.support import collect_sorted_rows


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    """Return a mapping from each input to the result of ``expression(column)``."""
    df = literal_frame(
        spark, list(enumerate(inputs)), {"position": "int", "given": data_type}
    )
    results = collect_sorted_rows(
        df.select("position", expression(col("given")).alias("result"))
    )
    return {value: result for value, (_, result) in zip(inputs, results, strict=True)}


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {"12": 12, " -1.5 ": -1.5, "+2e3": 2000, "0e+00": 0, ".5": 0.5}
    invalid_inputs = [
        "",
        " ",
        None,
        "NaN",
        "+Inf",
        "Infinity",
        "1e999",
        "12,400",
        "$4.10",
        "1d",
        "0x1p3",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, numbers.parse_number, expected) == expected


def test_to_count_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = {0.5: 1, 2.5: 3, -2.5: -3, 0.49: 0, 1e30: None}
    assert evaluate(spark, numbers.to_count, expected, "double") == expected


def test_parse_time_defaults_to_utc_and_returns_null_for_invalid_input(spark):
    expected = {
        "2024-02-29": at("2024-02-29 00:00"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-01-01T01:00:00.25+02:00": at("2023-12-31 23:00:00.25"),
        "2024-01-01T01:00:00Z": at("2024-01-01 01:00"),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "2024-1-1",
            "01/02/2024",
            "2024-01-01T10:00",
            "2024-01-01\n",
            "now",
            None,
        ]
    )
    assert evaluate(spark, clock.parse_time, expected) == expected


@examples(max_examples=8, deadline=None, database=None)
@given(
    st.sets(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=1,
        max_size=20,
    )
)
def test_timestamp_rounding_matches_python(spark, naive_timestamps):
    timestamps = [timestamp.replace(tzinfo=UTC) for timestamp in naive_timestamps]
    width = clock.QUARTER_HOUR
    floors = evaluate(
        spark, lambda column: clock.floor_time(column, width), timestamps, "timestamp"
    )
    ceilings = evaluate(
        spark, lambda column: clock.ceil_time(column, width), timestamps, "timestamp"
    )
    dates = evaluate(spark, clock.utc_date, timestamps, "timestamp")
    for timestamp in timestamps:
        floor = timestamp.replace(
            minute=timestamp.minute // 15 * 15, second=0, microsecond=0
        )
        ceiling = floor if floor == timestamp else floor + width
        assert floors[timestamp] == clock.floor_datetime(timestamp, width) == floor
        assert ceilings[timestamp] == clock.ceil_datetime(timestamp, width) == ceiling
        assert dates[timestamp] == timestamp.date()


def test_is_json_accepts_only_complete_strict_json(spark):
    # The malformed documents are synthetic.
    expected = dict.fromkeys(['{"a":[1]}', " [] ", "null", '"text"', "1e3"], True)
    expected |= dict.fromkeys(
        [
            "",
            None,
            '{"a":[1]',
            '{"a":1} x',
            '{"a":1}}',
            "{'a':1}",
            "[NaN]",
            "[1,]",
            "<html>",
        ],
        False,
    )
    expected |= dict.fromkeys(
        ['[1],"note":"x"', "1,2", '1],"b":[2', '{},"complete":true}'], False
    )
    assert evaluate(spark, text.is_json, expected) == expected


@examples(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é\\'), min_size=3, max_size=3), min_size=1, max_size=20
    )
)
def test_csv_parsing_round_trips_python_csv_output(spark, rows):
    expected = {}
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        expected[buffer.getvalue()] = [field.strip() for field in row]

    def parse_fields(line):
        return transform(F.slice(text.split_csv_line(line), 1, 3), text.csv_value)

    assert evaluate(spark, parse_fields, expected) == expected


def test_long_quoted_csv_field_is_not_truncated(spark):
    line = concat(lit('x,"'), repeat(lit('a,""'), 200_000), lit('",y'))
    value = text.csv_value(text.split_csv_line(line)[1])
    assert spark.range(1).select(length(value)).first()[0] == 600_000


@pytest.mark.parametrize(
    ("model", "model_id", "routed", "named"),
    [
        ("x-claude", "x", "anthropic", "anthropic"),
        ("Claude", "x", "anthropic", "unknown"),
        ("gpt-x", "Anthropic/x", "anthropic", "openai"),
        ("o1-mini", "", "openai", "openai"),
        ("o1", "", "local", "openai"),
        ("GEMINI", "x", "google", "unknown"),
        ("llama3", "GPU-box-1", "GPU", "unknown"),
        ("mistral-7b", "-7b", "local", "mistral"),
    ],
)
def test_infers_provider_from_routing_and_name(spark, model, model_id, routed, named):
    model_col = lit(model)
    providers = models.infer_provider_from_routing(
        model_col, lit(model_id)
    ), models.infer_provider_from_name(model_col)
    assert tuple(spark.range(1).select(*providers).first()) == (routed, named)


def test_strips_only_one_eight_digit_date_suffix(spark):
    expected = {"a-20240101": "a", "a-20240101-20240202": "a-20240101"}
    expected |= {name: name for name in ("a-202401011", "a-20240101\n", "a20240101")}
    assert evaluate(spark, models.undated, expected) == expected


@pytest.mark.parametrize(
    "wrong",
    [
        {"now": datetime(2024, 1, 1)},
        {"lag": -clock.MINUTE},
        {"window_width": timedelta(minutes=7)},
        {"backfill_cap": timedelta(minutes=20)},
    ],
)
def test_rejects_settings_that_would_misalign_windows(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
