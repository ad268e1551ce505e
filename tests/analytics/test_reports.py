"""Tests for session report edge cases that rarely occur in recorded data."""

from datetime import date
from unittest import mock

import pytest

from sessionweave.analytics import journeys, sql
from sessionweave.analytics.concurrency import device_visits, peak_concurrency
from sessionweave.analytics.journeys import count_funnel, top_paths
from sessionweave.analytics.summaries import settling_curve, summarize_sessions
from sessionweave.schema import DELIVERED_LOG_SCHEMA, RAW_LOG_SCHEMA
from sessionweave.sources.snapshot import Snapshot
from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    get_final_adaptive_plan,
)
from tests.support.model import DAY_MS, SESSION_GAP_MS, MINUTE_MS


def visits(spark, events_by_device, step_ms=2 * MINUTE_MS):
    rows = [
        (device, index * step_ms, event, "p")
        for device, events in events_by_device.items()
        for index, event in enumerate(events)
    ]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


@pytest.mark.parametrize("long_path_steps", [0, 2])
def test_long_path_threshold_does_not_change_ranking(spark, snapshot, long_path_steps):
    result_df = top_paths(
        Snapshot(spark, snapshot).complete_logs, long_path_steps=long_path_steps
    )
    assert_matches_sql(result_df, sql.TOP_SESSION_PATHS, snapshot)


def test_frequent_long_path_is_not_truncated(spark):
    logs = visits(spark, {"x": "aab" * 300, "y": "abb" * 300, "z": "c"})
    assert to_multiset(top_paths(logs, top=1, long_path_steps=10)) == {
        ("p", 1, ">".join("ab" * 300), 2): 1
    }


def test_only_top_ranked_long_paths_are_materialized(spark):
    logs = visits(
        spark, {pair: pair * 20 for pair in ("ab", "ac", "ba", "bc", "ca", "cb")}
    )
    with mock.patch.object(
        journeys, "_spell_paths", wraps=journeys._spell_paths
    ) as path_builder_spy:
        ranked_df = top_paths(logs, top=2, long_path_steps=10)
    assert to_multiset(ranked_df) == to_multiset(
        [("p", 1, ">".join("ab" * 20), 1), ("p", 2, ">".join("ac" * 20), 1)]
    )
    assert {row.device_id for row in path_builder_spy.call_args.args[0].collect()} == {
        "ab",
        "ac",
    }


def test_funnel_matches_steps_across_time_buckets(spark):
    logs = visits(
        spark,
        {
            "through": "bcbbacccbaac",
            "wrong order": "cba",
            "stops": "cab",
            "never": "bc",
        },
    )
    assert to_multiset(count_funnel(logs)) == {("p", 4, 3, 2, 1, 14.0 * MINUTE_MS): 1}
    assert to_multiset(
        count_funnel(logs, steps=["c", "a"]).select("reached_c", "reached_a")
    ) == {(4, 3): 1}


def test_funnel_does_not_advance_on_equal_timestamps(spark):
    assert to_multiset(count_funnel(visits(spark, {"d": "abc"}, step_ms=0))) == {
        ("p", 1, 1, 0, 0, None): 1
    }


def test_funnel_rejects_non_user_event_steps(spark):
    with pytest.raises(ValueError, match="user events"):
        count_funnel(visits(spark, {"d": "abc"}), steps=["a", "e"])


def test_concurrency_peaks_at_midnight_for_full_day_session(spark):
    logs = visits(
        spark, {"rig": "a" * (2 * DAY_MS // SESSION_GAP_MS)}, step_ms=SESSION_GAP_MS
    )
    assert to_multiset(peak_concurrency(logs)) == to_multiset(
        ("p", date(1970, 1, 1 + day), 1, 1, day * DAY_MS) for day in range(3)
    )


def test_summary_without_hot_keys_uses_one_scan_and_one_shuffle(spark, small):
    plan = get_final_adaptive_plan(
        summarize_sessions(Snapshot(spark, small).complete_logs)
    )
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 1)


def test_visit_spans_products_until_inactivity_gap_is_exceeded(spark):
    events = [
        (0, "a", "q"),
        (0, "b", "p"),
        (SESSION_GAP_MS, "a", "r"),
        (2 * SESSION_GAP_MS, "a", "q"),
        (3 * SESSION_GAP_MS, "e", "q"),
    ]
    logs = spark.createDataFrame(
        [("d", *event) for event in [*events, (3 * SESSION_GAP_MS + 1, "a", "r")]],
        RAW_LOG_SCHEMA,
    )
    assert to_multiset(device_visits(logs)) == to_multiset(
        [
            ("d", 0, 2 * SESSION_GAP_MS, 4, 3, "p"),
            ("d", 3 * SESSION_GAP_MS + 1, 3 * SESSION_GAP_MS + 1, 1, 1, "r"),
        ]
    )


def test_session_id_requires_first_event_and_completeness_requires_all_events(spark):
    arrival_days = {
        "prompt": (2, 2),
        "late head": (4, 2),
        "late tail": (2, 7),
        "lost tail": (2, 8),
    }
    rows = [
        (device, timestamp, "a", "p", date(1970, 1, day))
        for device, days in arrival_days.items()
        for timestamp, day in enumerate(days)
    ]
    rows.append(("too recent", 2 * DAY_MS, "a", "p", date(1970, 1, 4)))
    expected_ratios = [
        (0.75, 0.25),
        (0.75, 0.25),
        (1.0, 0.5),
        (1.0, 0.5),
        (1.0, 0.5),
        (1.0, 0.75),
    ]
    curve_df = settling_curve(spark.createDataFrame(rows, DELIVERED_LOG_SCHEMA))
    assert to_multiset(curve_df) == to_multiset(
        ("p", wait_days, 4, *ratios)
        for wait_days, ratios in enumerate(expected_ratios, 1)
    )
