"""Random counter samples and a pure-Python reference implementation of counter increases."""

import random
from collections import Counter, defaultdict

from meterbook.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR, floor_datetime
from tests.builders import HORIZON, sample


def generate_random_samples(seed: int, count: int = 1500) -> list[dict]:
    """Generate three days of samples with resets, duplicates, late arrivals and one hot series."""
    rng = random.Random(seed)
    return [
        sample(
            HORIZON - rng.randrange(1, 3 * 24 * 60) * MINUTE,
            rng.choice([rng.randrange(-5, 1000)] * 20 + ["NaN"]),
            user=rng.choice(["ada"] * 8 + ["bo", None]),
            delay=rng.choice([MINUTE] * 9 + [DAY]),
            instance=rng.choice(["a"] * 9 + ["b"]),
        )
        for _ in range(count)
    ]


def compute_expected_increases(samples: list[dict]) -> list[tuple]:
    """Return ``(user, timestamp, increase)`` for each valid, deduplicated sample."""
    values_by_series = defaultdict(dict)
    for row in samples:
        if row["raw_value"] != "NaN":
            values_by_ts = values_by_series[row["user_id"], frozenset(row["label_set"])]
            values_by_ts[row["ts"]] = max(
                values_by_ts.get(row["ts"], 0), int(row["raw_value"])
            )
    increases = []
    for (user, _), values_by_ts in values_by_series.items():
        previous = 0
        for ts, value in sorted(values_by_ts.items()):
            increases.append(
                (user, ts, value - previous if value >= previous else value)
            )
            previous = value
    return increases


def get_latest_samples_per_hour(samples: list[dict]) -> list[dict]:
    """Return the latest valid sample for each series and hour."""
    valid_samples = (row for row in samples if row["raw_value"] != "NaN")
    latest_by_series_hour = {
        (
            row["user_id"],
            frozenset(row["label_set"]),
            floor_datetime(row["ts"], HOUR),
        ): row
        for row in sorted(
            valid_samples, key=lambda row: (row["ts"], int(row["raw_value"]))
        )
    }
    return list(latest_by_series_hour.values())


def compute_expected_window_totals(
    samples: list[dict], window_width=QUARTER_HOUR
) -> Counter:
    """Return the nonzero window totals as a multiset of ``(user, window_start, tokens)``."""
    totals = Counter()
    for user, ts, increase in compute_expected_increases(samples):
        totals[user, floor_datetime(ts, window_width)] += increase
    return Counter(
        (*window_key, tokens) for window_key, tokens in totals.items() if tokens
    )
