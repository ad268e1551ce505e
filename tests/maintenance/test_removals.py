"""Tests for archiving old rows and withdrawing a batch, including crash recovery and idempotency."""

from datetime import date

import pytest

from sessionweave import DailyJob, JobConfig, SessionStore
from sessionweave.maintenance.retention import archive_old_rows
from sessionweave.maintenance.withdrawal import withdraw_day
from tests.support import model
from tests.support.compare import to_multiset, list_visible_files
from tests.support.faults import SimulatedCrash, stop_at_move
from tests.support.model import DAY_MS, SESSION_GAP_MS
from tests.support.tables import PREVIOUS_NOON_MS, RUN_DATE, write_landing_csv


@pytest.mark.parametrize("n_moves", [0, 2, 4])
def test_archiving_keeps_sessions_intact_and_rows_visible_after_crash(
    spark, make_store, store_path, tmp_path, n_moves
):
    cutoff_ms = model.start_of_day_ms(RUN_DATE) - 6 * DAY_MS
    retained_rows = [
        ("d", 0, "a", "p", "S"),
        ("d", cutoff_ms - 1, "a", "p", "S"),
        ("d", cutoff_ms, "a", "p", "S"),
    ]
    retained_rows += [
        ("d", cutoff_ms, "e", "p", "n/a"),
        ("d", cutoff_ms, "e", "p", None),
    ]
    expired_rows = [
        ("d", cutoff_ms - 1, "e", "p", "n/a"),
        ("d", cutoff_ms - 1, "e", "p", None),
        *[("e", DAY_MS, "a", "p", "S")] * 2,
    ]
    store = make_store(retained_rows + expired_rows)
    archive = SessionStore(spark, str(tmp_path / "archive"))
    unaffected_files = {
        file
        for file in list_visible_files(store_path)
        if "day=01" in file or "day=08" in file
    }

    with pytest.raises(SimulatedCrash), stop_at_move(n_moves):
        archive_old_rows(store, archive, RUN_DATE, 6)
    assert len(store.days()) == 4 or to_multiset(archive.read()) == to_multiset(
        expired_rows
    )
    archive_old_rows(store, archive, RUN_DATE, 6)
    assert archive_old_rows(store, archive, RUN_DATE, 6) == []
    assert (to_multiset(store.read()), to_multiset(archive.read())) == (
        to_multiset(retained_rows),
        to_multiset(expired_rows),
    )
    assert store.days() == [date(1970, 1, 1), date(2021, 4, 7), date(2021, 4, 8)]
    assert unaffected_files <= list_visible_files(store_path)


@pytest.mark.parametrize("n_moves", [0, 3])
def test_withdrawal_removes_only_batch_rows_and_marks_files_unprocessed(
    spark, make_store, store_path, tmp_path, n_moves
):
    first, middle, last = (
        ("d", PREVIOUS_NOON_MS + step * SESSION_GAP_MS, "a", "p") for step in range(3)
    )
    unaffected_rows = [
        ("d", 0, "a", "p", "d#p#0"),
        ("e", PREVIOUS_NOON_MS, "a", "p", "imported"),
    ]
    make_store(model.enrich([first, last]) + unaffected_rows)
    job = DailyJob(spark, JobConfig(str(tmp_path / "raw"), str(store_path)))
    file = write_landing_csv(tmp_path / "raw", RUN_DATE, "x.csv", [middle, last])
    job.run(RUN_DATE)
    unaffected_files = {
        file for file in list_visible_files(store_path) if file.startswith("year=1970")
    }

    with pytest.raises(SimulatedCrash), stop_at_move(n_moves):
        withdraw_day(job.landing, job.store, RUN_DATE)
    assert job.landing.processed(RUN_DATE)
    for _ in range(2):
        withdraw_day(job.landing, job.store, RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(
        model.enrich([first, last]) + unaffected_rows
    )
    assert list(job.landing.unprocessed(RUN_DATE)) == [f"file:{file}"]
    assert unaffected_files <= list_visible_files(store_path)
