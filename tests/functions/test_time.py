"""Test date and time-bin functions against Python integer arithmetic, including the limits of the 64-bit range."""

import random
from datetime import date

import pytest

from sessionweave.functions.bins import bin_index
from sessionweave.functions.epoch import lookup_by_day, saturating_add, utc_date
from tests.support import model
from tests.support.compare import to_multiset
from tests.support.model import DAY_MS, SESSION_GAP_MS

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
FIRST_MS = model.start_of_day_ms(date.min)
LAST_MS = model.start_of_day_ms(date.max)
BOUNDARY_TIMESTAMPS = [
    LONG_MIN + 1,
    FIRST_MS,
    -DAY_MS,
    0,
    DAY_MS,
    LAST_MS,
    LAST_MS + DAY_MS,
    LONG_MAX - 1,
]
TIMESTAMPS = [
    boundary + offset for boundary in BOUNDARY_TIMESTAMPS for offset in (-1, 0, 1)
] + random.Random(0).sample(range(-(2**42), 2**42), 200)


@pytest.fixture
def instants(spark):
    return spark.createDataFrame(
        [(ts,) for ts in [*TIMESTAMPS, None]], "timestamp bigint"
    )


def map_timestamps(func):
    return to_multiset([*((ts, func(ts)) for ts in TIMESTAMPS), (None, None)])


def test_utc_date_rounds_down_and_clamps_to_date_range(instants):
    expected = map_timestamps(
        lambda ts: model.epoch_ms_to_date(min(max(ts, FIRST_MS), LAST_MS))
    )
    assert to_multiset(instants.select("timestamp", utc_date())) == expected


@pytest.mark.parametrize("delta_ms", [-SESSION_GAP_MS, 0, SESSION_GAP_MS])
def test_saturating_add_clamps_to_long_range(instants, delta_ms):
    expected = map_timestamps(lambda ts: min(max(ts + delta_ms, LONG_MIN), LONG_MAX))
    assert (
        to_multiset(instants.select("timestamp", saturating_add("timestamp", delta_ms)))
        == expected
    )


@pytest.mark.parametrize(
    ("asked", "width"),
    [(-5, 1), (0, 1), (1, 1), (7, 4), (8, 8), (SESSION_GAP_MS, 262_144)],
)
def test_bin_width_rounds_down_to_power_of_two(instants, asked, width):
    assert to_multiset(
        instants.select("timestamp", bin_index("timestamp", asked))
    ) == map_timestamps(lambda ts: ts // width)


def test_lookup_by_day_supports_full_date_range(instants):
    result_df = instants.select(
        "timestamp", lookup_by_day({date.min: 1, date.max: 2}, utc_date())
    )
    assert to_multiset(result_df) == map_timestamps(
        lambda ts: 1 if ts < FIRST_MS + DAY_MS else 2 if ts >= LAST_MS else None
    )
