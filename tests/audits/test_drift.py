"""Tests for session ID drift between daily runs and a single full run."""

from collections import Counter, defaultdict

from sessionweave.audits import drift, queries, sql
from sessionweave.config import JobConfig
from sessionweave.operators.hot_keys import HOT_KEY_ROWS_SETTING
from sessionweave.schema import DELIVERED_LOG_SCHEMA
from tests.support import model
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.tables import PREVIOUS_NOON_MS, RUN_DATE, read_table
from tests.support.work import measured


def verdict(daily_id, single_run_id):
    if daily_id == single_run_id:
        return "same"
    return (
        "daily_outside"
        if daily_id == "n/a"
        else "single_outside" if single_run_id == "n/a" else "renamed"
    )


def test_drift_matches_reference_model(spark, snapshot):
    raw_rows = read_table(snapshot, "raw_logs")
    single_run_ids = {row[:4]: row[4] for row in model.enrich(raw_rows)}
    verdict_counts = defaultdict(Counter)
    for arrival_date, *row in model.replay_daily_runs(raw_rows):
        verdict_counts[arrival_date, row[3]][
            verdict(row[4], single_run_ids[tuple(row[:4])])
        ] += 1
    expected = [
        (
            *group_key,
            counts.total(),
            *(
                counts[name]
                for name in ("same", "daily_outside", "single_outside", "renamed")
            ),
        )
        for group_key, counts in verdict_counts.items()
    ]
    assert to_multiset(queries.batch_cut_drift(spark, snapshot)) == to_multiset(
        expected
    )


def test_drift_shuffles_each_row_once_per_session_id_computation(spark):
    rows = [(f"d{i}", PREVIOUS_NOON_MS, "a", "p", RUN_DATE) for i in range(1_000)]
    with measured(spark) as metrics:
        actual = to_multiset(
            drift.compare_daily_to_single_run(
                spark.createDataFrame(rows, DELIVERED_LOG_SCHEMA), JobConfig()
            )
        )
    assert actual == {(RUN_DATE, "p", 1_000, 1_000, 0, 0, 0): 1}
    assert 0 < metrics.shuffled_rows < 2_100


def test_lookback_miss_report_matches_sql_with_hot_key(spark, configure, awkward):
    configure({HOT_KEY_ROWS_SETTING: 100})
    assert_matches_sql(
        queries.lookback_miss_report(spark, awkward), sql.LOOKBACK_MISS_REPORT, awkward
    )
