"""Tests for sequences of incremental runs, compared against the reference model."""

from sessionweave.plans import queries
from tests.support import model
from tests.support.compare import to_multiset
from tests.support.tables import RUN_DATE, read_table, write_snapshot


def split_pending_and_stored_rows(snapshot):
    arrival_times = {
        path: arrived_at
        for path, is_dir, _, arrived_at in read_table(snapshot, "storage_listing")
        if not is_dir
    }
    raw_rows = read_table(snapshot, "raw_logs")
    pending_rows = [
        row
        for row in raw_rows
        if row[5].endswith(".csv") and f"{row[5]}.processed" not in arrival_times
    ]
    return (
        pending_rows,
        [row for row in read_table(snapshot, "session_logs") if row[4] is not None],
        arrival_times,
    )


def test_backfill_matches_reference_model(spark, snapshot):
    pending_rows, stored_rows, _ = split_pending_and_stored_rows(snapshot)
    assert to_multiset(queries.backfill_arrival_days(spark, snapshot)) == to_multiset(
        model.replay_daily_runs(pending_rows, stored_rows)
    )


def test_same_day_reruns_match_reference_model(spark, snapshot):
    pending_rows, stored_rows, arrival_times = split_pending_and_stored_rows(snapshot)
    runs = sorted(
        (started_at, run_id)
        for run_id, day, started_at in read_table(snapshot, "run_schedule")
        if day == RUN_DATE
    )
    expected, processed_files = [], set()
    for started_at, run_id in runs:
        new_files = {
            path
            for path, arrived_at in arrival_times.items()
            if arrived_at <= started_at
        } - processed_files
        output_rows = model.simulate_daily_run(
            [row for row in pending_rows if row[4] == RUN_DATE and row[5] in new_files],
            stored_rows,
            RUN_DATE,
        )
        processed_files |= new_files
        stored_rows += output_rows
        expected += [(run_id, *row) for row in output_rows]
    assert to_multiset(queries.same_day_reruns(spark, snapshot)) == to_multiset(
        expected
    )


def test_ingests_csv_text_with_extreme_timestamps(spark, tmp_path):
    rows = [("d", ts, "a", "p") for ts in (-(2**63), 2**63 - 2, 2**63 - 1)]
    lines = [
        "device_id,timestamp,event,product",
        *(",".join(map(str, row)) for row in rows),
    ]
    snapshot = write_snapshot(
        tmp_path,
        csv_lines=[("x.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    assert to_multiset(
        queries.csv_text_to_session_store(spark, snapshot)
    ) == to_multiset(model.enrich(rows))
