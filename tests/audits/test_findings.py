"""Tests for the file, clock and store audits, using synthetic data with hand-computed expected results."""

from datetime import date

from sessionweave.audits import queries
from tests.support.compare import to_multiset
from tests.support.model import DAY_MS, SESSION_GAP_MS
from tests.support.tables import PREVIOUS_NOON_MS, RUN_DATE, write_snapshot

RAW = "data/raw/year=2021/month=04/day=14"
STORE = "data/processed/year=2021/month=04/day=13"
MEBIBYTE = 1024 * 1024


def test_stray_files_reports_unread_files_except_metadata(spark, tmp_path):
    expected_reasons = {
        f"{RAW}/x.CSV": "wrong_suffix",
        f"{RAW}/.x.csv.part": "wrong_suffix",
        f"{RAW}/_retry/u.csv": "misplaced",
        "data/raw/year=2021/month=4/day=14/x.csv": "misplaced",
        f"{STORE}/_x.parquet": "hidden",
        f"{STORE}/x.csv": "wrong_suffix",
    }
    data_paths = [f"{RAW}/x.csv", f"{RAW}/_u.csv", f"{STORE}/x.parquet"]
    metadata_paths = [
        f"{RAW}/x.csv.processed",
        f"{STORE}/.x.crc",
        f"{STORE}/_SUCCESS",
        "data/processed/_journal/done/x",
    ]
    listing = [
        (path, False, 1, 0)
        for path in [*expected_reasons, *data_paths, *metadata_paths, "elsewhere/x"]
    ]
    result_df = queries.stray_files(
        spark, write_snapshot(tmp_path, storage_listing=listing)
    )
    assert to_multiset(result_df.select("path", "reason")) == to_multiset(
        expected_reasons.items()
    )


def test_compaction_backlog_counts_excess_files_for_partition_size(spark, tmp_path):
    listing = [(f"{STORE}/{i}.parquet", False, 26 * MEBIBYTE, i) for i in range(5)]
    listing += [
        (f"{STORE}/x.crc", False, 1, 9),
        (f"{STORE[:-1]}2/big.parquet", False, 999 * MEBIBYTE, 7),
    ]
    assert to_multiset(
        queries.compaction_backlog(
            spark, write_snapshot(tmp_path, storage_listing=listing)
        )
    ) == to_multiset(
        [
            (date(2021, 4, 13), 5, 130 * MEBIBYTE, 26 * MEBIBYTE, 4, 3),
            (date(2021, 4, 12), 1, 999 * MEBIBYTE, 999 * MEBIBYTE, 7, 0),
        ]
    )


def test_clock_fault_thresholds_are_one_day_ahead_and_six_days_behind(spark, tmp_path):
    lags = {"sound": [0, 5], "ahead": [-1, 1, 1, 1], "behind": [6, 400]}
    raw_rows = [
        (device, PREVIOUS_NOON_MS + (1 - lag) * DAY_MS, "a", "p", RUN_DATE, "x.csv")
        for device in lags
        for lag in lags[device]
    ]
    assert to_multiset(
        queries.device_clock_faults(spark, write_snapshot(tmp_path, raw_logs=raw_rows))
    ) == to_multiset(
        [("ahead", 4, 1, 0, -1, 1, 0.25), ("behind", 2, 0, 2, 6, 400, 1.0)]
    )


def test_shared_session_ids_reports_only_valid_ids_spanning_multiple_keys(
    spark, tmp_path
):
    keys = [("d", "p"), ("d", "p"), ("d", "q"), ("e", "p")]
    stored_rows = [
        (d, ts, "a", p, session_id)
        for ts, (d, p) in enumerate(keys)
        for session_id in ("import", "n/a", None, d + p)
    ]
    assert to_multiset(
        queries.shared_session_ids(
            spark, write_snapshot(tmp_path, session_logs=stored_rows)
        )
    ) == {("import", 3, 4, 0, 3): 1}


def test_lookback_sizing_attributes_continued_sessions_to_stored_day(spark, tmp_path):
    old_ts = PREVIOUS_NOON_MS - 9 * DAY_MS
    stored_rows = [
        ("d", PREVIOUS_NOON_MS, "a", "p", "S"),
        ("e", PREVIOUS_NOON_MS, "e", "p", "n/a"),
    ]
    stored_rows += [("d", old_ts, "a", "p", "T"), ("d", 0, "a", "p", "U")]
    new_rows = [
        ("d", PREVIOUS_NOON_MS + SESSION_GAP_MS, "e"),
        ("d", PREVIOUS_NOON_MS + SESSION_GAP_MS + 1, "e"),
        ("e", PREVIOUS_NOON_MS + 1, "e"),
        ("d", old_ts + 1, "e"),
    ]
    new_rows += [("d", old_ts + 2, "b"), ("d", old_ts + 3, "b")]
    snapshot = write_snapshot(
        tmp_path,
        session_logs=stored_rows,
        raw_logs=[(*row, "p", RUN_DATE, "x.csv") for row in new_rows],
    )
    assert to_multiset(queries.lookback_sizing(spark, snapshot)) == to_multiset(
        [
            (date(2021, 4, 13), 1, 2, 1, 1),
            (date(2021, 4, 4), 10, 1, 2, 1),
            (date(1970, 1, 1), 18_731, 1, 0, 0),
        ]
    )
