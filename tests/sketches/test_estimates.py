"""Tests that each estimate is within its documented error bound of the exact value."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sessionweave.schema import RAW_LOG_SCHEMA
from sessionweave.sketches import queries
from sessionweave.sketches.distributions import heavy_devices
from sessionweave.sketches.membership import StoredEventFilter
from sessionweave.sketches.reach import ReachSketches
from sessionweave.sketches.sampling import sample_sessions
from sessionweave.sources.snapshot import Snapshot
from tests.support import model
from tests.support.compare import to_multiset
from tests.support.tables import RUN_DATE, read_table


@pytest.fixture(params=["medium", "awkward", "empty"])
def snapshot(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(snapshot):
    return model.filter_complete_rows(read_table(snapshot, "raw_logs"))


def test_rolling_reach_is_within_error_bounds(spark, snapshot, raw):
    active_devices = defaultdict(set)
    for device, timestamp, event, product, *_ in raw + read_table(
        snapshot, "session_logs"
    ):
        if event in model.USER_EVENTS:
            active_devices[product, model.epoch_ms_to_date(timestamp)].add(device)
    estimates = queries.approx_rolling_reach(spark, snapshot).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(active_devices)
    for product, day, day_devices, week_devices in estimates:
        weekly_active_devices = set().union(
            *(
                active_devices.get((product, day - timedelta(days=offset)), ())
                for offset in range(7)
            )
        )
        for estimate, exact_count in (
            (day_devices, len(active_devices[product, day])),
            (week_devices, len(weekly_active_devices)),
        ):
            assert abs(estimate - exact_count) <= 0.05 * exact_count + 2


def test_reach_sketch_add_is_idempotent_at_high_cardinality(spark, tmp_path):
    logs_df = (
        spark.range(200_000)
        .selectExpr("string(id)", "0", "'a'", "'p'")
        .toDF(*RAW_LOG_SCHEMA.names)
    )
    sketches = ReachSketches(spark, str(tmp_path))
    for _ in range(2):
        sketches.add(logs_df)
        assert sketches.estimate().first().week_devices == pytest.approx(
            200_000, rel=0.03
        )


def test_pause_quantiles_are_within_rank_error_bounds(spark, snapshot, raw):
    pauses = {product: sorted(values) for product, values in model.pauses(raw).items()}
    quantiles = queries.approx_pause_quantiles(spark, snapshot).collect()
    assert to_multiset(row[:3] for row in quantiles) == to_multiset(
        (product, percentile, len(pauses[product]))
        for product in pauses
        for percentile in (50, 75, 90, 95, 99)
    )
    for product, percentile, n_pauses, pause_ms in quantiles:
        min_rank = bisect_left(pauses[product], pause_ms) + 1
        max_rank = bisect_right(pauses[product], pause_ms)
        tolerance = 0.005 * n_pauses + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= percentile * n_pauses / 100 <= max_rank + tolerance
        )


def test_heavy_hitters_are_within_error_bounds(spark, snapshot, raw):
    daily_totals = Counter(row[4] for row in raw)
    device_counts = Counter((row[4], row[0]) for row in raw)
    heavy_hitters = queries.approx_heavy_devices(spark, snapshot).collect()
    assert {row[:2] for row in heavy_hitters} >= {
        key
        for key, count in device_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    }
    for day, device, n_rows, estimate in heavy_hitters:
        assert n_rows == daily_totals[day]
        assert device_counts[day, device] >= 0.004 * n_rows
        assert abs(estimate - device_counts[day, device]) <= 0.001 * n_rows


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2_000
    device = (
        F.when(bucket < 10, "heavy")
        .when(bucket < 17, "light")
        .otherwise(F.col("id").cast("string"))
    )
    logs_df = spark.range(1_000_000).select(
        device.alias("device_id"), F.lit(RUN_DATE).alias("arrival_date")
    )
    ((_, device_id, _, estimate),) = heavy_devices(logs_df).collect()
    assert (device_id, estimate) == ("heavy", pytest.approx(5_000, abs=1_000))


def test_stored_event_filter_has_no_false_negatives(spark, snapshot, raw):
    event_counts = Counter(row[:4] for row in raw)
    stored_events = event_counts.keys() & {
        row[:4] for row in read_table(snapshot, "session_logs")
    }
    rows = queries.approx_already_stored(spark, snapshot).collect()
    flagged_events = {row[:4] for row in rows}
    assert to_multiset(rows) == to_multiset(
        (*event, event_counts[event]) for event in flagged_events
    )
    assert flagged_events >= stored_events
    assert (
        len(flagged_events - stored_events)
        <= 0.01 * (len(event_counts) - len(stored_events)) + 10
    )


def test_false_positive_rate_stays_low_after_refresh(spark, tmp_path):
    def create_events_df(start, end):
        return (
            spark.range(start, end)
            .select(F.lit("d"), "id", F.lit("a"), F.lit("p"))
            .toDF(*RAW_LOG_SCHEMA.names)
        )

    event_filter = StoredEventFilter(spark, str(tmp_path))
    event_filter.refresh(create_events_df(-100, 100))
    event_filter.refresh(create_events_df(0, 50_000))
    assert event_filter.screen(create_events_df(-100, 50_000)).count() == 50_100
    assert event_filter.screen(create_events_df(50_000, 150_000)).count() < 400


def test_samples_whole_sessions_at_ten_percent_rate(spark, snapshot, raw):
    sessions = model.sessions(raw)
    sampled_rows = queries.whole_session_sample(spark, snapshot).collect()
    sampled_sessions = {
        (row.device_id, row.product, row.session_id) for row in sampled_rows
    }
    assert to_multiset(sampled_rows) == to_multiset(
        row for session in sampled_sessions for row in sessions[session]
    )
    total_counts = Counter(session[1] for session in sessions)
    sampled_counts = Counter(session[1] for session in sampled_sessions)
    for n_sampled, n_sessions in [
        (len(sampled_sessions), len(sessions)),
        *((sampled_counts[product], total_counts[product]) for product in total_counts),
    ]:
        assert abs(n_sampled - n_sessions / 10) <= 1.5 * math.sqrt(n_sessions) + 2


def test_sample_is_independent_of_row_order(spark, small):
    logs_df = Snapshot(spark, small).complete_logs
    assert (
        to_multiset(sample_sessions(logs_df))
        == to_multiset(sample_sessions(logs_df.repartition(5)))
        <= to_multiset(sample_sessions(logs_df, 0.3))
    )
