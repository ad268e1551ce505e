"""Tests for the store contents after maintenance jobs, including crash recovery and idempotency."""

import random
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sessionweave import SessionStore
from sessionweave.maintenance.compaction import CompactionError, FileSize, compact_store
from sessionweave.maintenance.dedup import insert_missing_events, remove_copies
from sessionweave.maintenance.queries import store_compaction
from sessionweave.maintenance.relabel import merge_late_rows, repair_since, repair_store
from sessionweave.schema import RAW_LOG_SCHEMA, SESSION_LOG_SCHEMA
from sessionweave.sources.journal import ConcurrentChangeError
from tests.support import model
from tests.support.compare import to_multiset, list_visible_files
from tests.support.faults import SimulatedCrash, stop_at_move
from tests.support.model import DAY_MS, SESSION_GAP_MS
from tests.support.tables import (
    PREVIOUS_NOON_MS,
    RUN_DATE,
    generate_random_history,
    generate_random_logs,
    read_table,
)

VALID_DAY_ROWS = [("quiet", 0, "a", "p", "quiet#p#0")]


@pytest.fixture(scope="module")
def messy_rows():
    rng = random.Random(0)
    return generate_random_history(
        rng, generate_random_logs(rng, [("d", "p"), ("e", "p")], 30, [RUN_DATE])
    )


def list_1970_files(store_path):
    return {
        file for file in list_visible_files(store_path) if file.startswith("year=1970")
    }


def test_repair_fixes_session_ids_in_place_and_is_idempotent(
    make_store, store_path, messy_rows
):
    store = make_store(messy_rows + VALID_DAY_ROWS)
    unaffected_files = list_1970_files(store_path)
    assert repair_store(store).count() > 0
    assert to_multiset(store.read()) == to_multiset(
        model.enrich(messy_rows + VALID_DAY_ROWS)
    )
    assert list_1970_files(store_path) == unaffected_files

    files_after_repair = list_visible_files(store_path)
    assert repair_store(store).count() == 0
    assert list_visible_files(store_path) == files_after_repair


def test_incremental_repair_fixes_whole_store_when_earlier_partitions_are_valid(
    make_store, store_path
):
    rng = random.Random(0)
    logs = generate_random_logs(
        rng,
        [(f"d{i}", "p") for i in range(12)],
        60,
        [RUN_DATE, RUN_DATE + timedelta(days=1)],
    )
    valid_rows = [
        row for row in model.enrich(logs) if model.epoch_ms_to_date(row[1]) < RUN_DATE
    ]
    store = make_store(
        valid_rows
        + generate_random_history(
            rng, [row for row in logs if model.epoch_ms_to_date(row[1]) >= RUN_DATE]
        )
    )
    unaffected_files = {
        file for file in list_visible_files(store_path) if "day=13" in file
    }
    assert repair_since(store, RUN_DATE).count() > 0
    assert to_multiset(store.read()) == to_multiset(model.enrich(logs))
    assert unaffected_files <= list_visible_files(store_path)


def test_late_event_between_two_stored_sessions_merges_them(
    spark, make_store, store_path
):
    first = ("d", PREVIOUS_NOON_MS, "a", "p")
    last = ("d", PREVIOUS_NOON_MS + 2 * SESSION_GAP_MS, "b", "p")
    unaffected_row = ("other", PREVIOUS_NOON_MS, "a", "p", "wrong but not ours")
    store = make_store(
        [*model.enrich([first, last, last]), unaffected_row, *VALID_DAY_ROWS]
    )
    unaffected_files = list_1970_files(store_path)

    late_rows = [
        ("d", PREVIOUS_NOON_MS + SESSION_GAP_MS, "c", "p"),
        ("d", PREVIOUS_NOON_MS + DAY_MS, "e", "p"),
        ("d", None, "a", "p"),
    ]
    changes = merge_late_rows(store, spark.createDataFrame(late_rows, RAW_LOG_SCHEMA))
    assert to_multiset(changes.select("action")) == {("insert",): 2, ("update",): 2}
    assert to_multiset(store.read()) == to_multiset(
        [
            *model.enrich([first, last, last, *late_rows]),
            unaffected_row,
            *VALID_DAY_ROWS,
        ]
    )
    assert list_1970_files(store_path) == unaffected_files


def test_dedup_keeps_session_id_that_later_runs_would_reuse(make_store, store_path):
    session_ids = {
        "a": ["n/a", "A", "B", None, "B"],
        "b": [None, "n/a"],
        "c": [None, None],
    }
    store = make_store(
        [
            ("d", PREVIOUS_NOON_MS, event, "p", session_id)
            for event in session_ids
            for session_id in session_ids[event]
        ]
        + VALID_DAY_ROWS
    )
    unaffected_files = list_1970_files(store_path)
    duplicates = remove_copies(store).select("event", "n_copies", "n_labels")
    assert to_multiset(duplicates) == to_multiset(
        [("a", 5, 3), ("b", 2, 1), ("c", 2, 0)]
    )
    expected_rows = [
        ("d", PREVIOUS_NOON_MS, "a", "p", "B"),
        ("d", PREVIOUS_NOON_MS, "b", "p", "n/a"),
        ("d", PREVIOUS_NOON_MS, "c", "p", None),
    ]
    assert to_multiset(store.read()) == to_multiset(expected_rows + VALID_DAY_ROWS)
    assert list_1970_files(store_path) == unaffected_files
    assert remove_copies(store).count() == 0


def test_insert_missing_events_is_idempotent(spark, make_store, store_path):
    stored_rows = [("d", DAY_MS - 1, "a", "p", "S"), ("d", DAY_MS + 5, "e", "p", None)]
    store = make_store(stored_rows)
    raw_df = spark.createDataFrame(
        [("d", DAY_MS, "b", "p"), ("d", DAY_MS, "b", "p"), ("d", DAY_MS + 5, "e", "p")],
        RAW_LOG_SCHEMA,
    )
    insert_missing_events(store, raw_df)
    assert to_multiset(store.read()) == to_multiset(
        [*stored_rows, ("d", DAY_MS, "b", "p", "S")]
    )
    paths_before = set(store_path.rglob("*"))
    insert_missing_events(store, raw_df)
    assert set(store_path.rglob("*")) == paths_before


def test_compaction_merges_small_files_and_keeps_every_row(
    make_store, store_path, messy_rows
):
    store = make_store(messy_rows, messy_rows, VALID_DAY_ROWS)
    unaffected_files = list_1970_files(store_path)
    assert compact_store(store) == [date(2021, 4, 13), date(2021, 4, 14)]
    assert [len(files) for files in store.files_by_day().values()] == [1, 1, 1]
    assert to_multiset(store.read()) == to_multiset(messy_rows * 2 + VALID_DAY_ROWS)
    assert list_1970_files(store_path) == unaffected_files
    assert compact_store(store) == []


def test_compaction_splits_large_partition_of_duplicates_across_files(
    spark, make_store
):
    store = make_store()
    for _ in range(8):
        store.append(
            spark.range(30_000)
            .select(*map(F.lit, VALID_DAY_ROWS[0]))
            .toDF(*SESSION_LOG_SCHEMA.names)
        )
    compact_store(store, FileSize(target_bytes=1, min_rows=60_000))
    assert 1 < len(store.files()) <= 4
    assert store.read().count() == 240_000


def test_compaction_keeps_original_files_when_validation_fails(
    make_store, store_path, messy_rows
):
    store = make_store(messy_rows, messy_rows)
    files_before = list_visible_files(store_path)
    original_stage = SessionStore.stage
    lossy_stage_patch = mock.patch.object(
        SessionStore,
        "stage",
        lambda self, df, **options: original_stage(self, df.distinct()),
    )
    with pytest.raises(CompactionError), lossy_stage_patch:
        compact_store(store)
    assert list_visible_files(store_path) == files_before


def test_compaction_aborts_on_concurrent_append_without_data_loss(make_store):
    store = make_store(VALID_DAY_ROWS, VALID_DAY_ROWS)
    original_retire = store.retire_days

    def append_then_retire(days):
        make_store(VALID_DAY_ROWS)
        return original_retire(days)

    with pytest.raises(ConcurrentChangeError), mock.patch.object(
        store, "retire_days", append_then_retire
    ):
        compact_store(store)
    assert to_multiset(store.read()) == to_multiset(VALID_DAY_ROWS * 3)


def test_compaction_dry_run_accounts_for_every_row(spark, snapshot):
    stored_rows = read_table(snapshot, "session_logs")
    report = store_compaction(spark, snapshot).collect()
    assert sorted(summary.event_date for summary in report) == sorted(
        {model.epoch_ms_to_date(row[1]) for row in stored_rows}
    )
    for day, *stats, files_before, files_after in report:
        rows = [row for row in stored_rows if model.epoch_ms_to_date(row[1]) == day]
        assert stats == [
            len(rows),
            len(set(rows)),
            min(row[1] for row in rows),
            max(row[1] for row in rows),
        ]
        assert files_before >= files_after == 1


@pytest.mark.parametrize("job", [repair_store, remove_copies, compact_store])
def test_rerun_after_crash_matches_uninterrupted_run(
    spark, make_store, tmp_path, messy_rows, job
):
    reference_store = SessionStore(spark, str(tmp_path / "unstopped"))
    reference_store.append(spark.createDataFrame(messy_rows * 2, SESSION_LOG_SCHEMA))
    job(reference_store)

    store = make_store(messy_rows, messy_rows)
    with pytest.raises(SimulatedCrash), stop_at_move(3):
        job(store)
    job(store)
    assert to_multiset(store.read()) == to_multiset(reference_store.read())
