"""Integration tests for the daily job on the local filesystem."""

import random
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sessionweave import DailyJob, JobConfig, LandingArea, SessionStore, enrich_files
from sessionweave.operators.hot_keys import HOT_KEY_ROWS_SETTING
from sessionweave.plans.enrichment import DeliveryRefusedError
from sessionweave.plans.inbox import ingest_lines, get_quarantine_table
from sessionweave.plans.profiles import run_profiles
from sessionweave.scratch import SMALL_INPUT_SETTING
from sessionweave.sources.csv_lines import read_lines
from sessionweave.sources.journal import ConcurrentChangeError, Journal
from sessionweave.sources.raw_csv import UnreadableFilesError
from tests.support import model
from tests.support.compare import to_multiset, list_visible_files
from tests.support.faults import SimulatedCrash, stop_at_move
from tests.support.model import DAY_MS, MINUTE_MS
from tests.support.tables import (
    PREVIOUS_NOON_MS,
    RUN_DATE,
    write_landing_csv,
    generate_random_history,
    generate_random_logs,
)

NEXT_DATE = RUN_DATE + timedelta(days=1)
ROWS = [
    ("d", PREVIOUS_NOON_MS, "a", "p"),
    ("d", PREVIOUS_NOON_MS, "a", "p"),
    ("d", PREVIOUS_NOON_MS + MINUTE_MS, "e", "p"),
    ("d", PREVIOUS_NOON_MS - DAY_MS, "e", "p"),
]


@pytest.fixture
def raw_path(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def job(spark, raw_path, store_path):
    return DailyJob(spark, JobConfig(str(raw_path), str(store_path)))


def test_run_partitions_by_event_date_and_marks_files_processed(job, raw_path):
    file = write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    job.run(RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS))
    assert job.store.folders() == [
        "year=2021/month=04/day=12",
        "year=2021/month=04/day=13",
    ]
    assert file.with_name("x.csv.processed").read_bytes() == b""


def test_run_without_new_files_is_noop(job, raw_path, tmp_path):
    job.run(RUN_DATE)
    assert not list(tmp_path.iterdir())
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    job.run(RUN_DATE)
    paths_before = set(tmp_path.rglob("*"))
    job.run(RUN_DATE)
    assert set(tmp_path.rglob("*")) == paths_before


def test_late_arriving_file_continues_sessions_from_previous_run(job, raw_path):
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    job.run(RUN_DATE)
    write_landing_csv(
        raw_path, RUN_DATE, "y.csv", [("d", PREVIOUS_NOON_MS + 6 * MINUTE_MS, "b", "p")]
    )
    appended_df = job.store.read_files(job.run(RUN_DATE).change.files)
    assert to_multiset(appended_df) == {
        (
            "d",
            PREVIOUS_NOON_MS + 6 * MINUTE_MS,
            "b",
            "p",
            f"d#p#{PREVIOUS_NOON_MS}",
            "2021",
            "04",
            "13",
        ): 1
    }


def test_large_run_with_hot_key_matches_reference_model_and_removes_temp_files(
    job, configure, make_store, raw_path, tmp_path
):
    configure({SMALL_INPUT_SETTING: 0, HOT_KEY_ROWS_SETTING: 300})
    rng = random.Random(0)
    keys = [("rig", "p")] * 6 + [("d", "p"), ("d", "q")]
    days = [RUN_DATE - timedelta(days=offset) for offset in range(8)]
    raw_rows = [row for row in generate_random_logs(rng, keys, 60, days) if row[2]]
    history_rows = generate_random_history(
        rng, generate_random_logs(rng, keys, 90, days)
    )
    make_store(history_rows)
    write_landing_csv(raw_path, RUN_DATE, "x.csv", [*raw_rows, ("d", "", "a", "p")])

    with mock.patch(
        "sessionweave.scratch._shared_folder", return_value=str(tmp_path / "shared")
    ):
        assert job.run(RUN_DATE).check.bad_rows == 1
    assert to_multiset(job.store.read()) == to_multiset(
        history_rows + model.simulate_daily_run(raw_rows, history_rows, RUN_DATE)
    )
    for temp_dir in ("shared/sessionweave", "processed/_journal/staged"):
        assert not list((tmp_path / temp_dir).iterdir())


def test_run_ingests_only_unprocessed_top_level_csv_files_for_run_date(job, raw_path):
    names = [
        "new.csv",
        "done.csv",
        "done.csv.processed",
        "x.CSV",
        "x.csv.tmp",
        "folder.csv/x.csv",
        "_hidden.csv",
    ]
    for name in names:
        write_landing_csv(
            raw_path, RUN_DATE, name, [(name, PREVIOUS_NOON_MS, "a", "p")]
        )
    write_landing_csv(raw_path, NEXT_DATE, "new.csv.processed", [])
    run = job.run(RUN_DATE)
    assert sorted(row.device_id for row in job.store.read().collect()) == [
        "_hidden.csv",
        "new.csv",
    ]
    assert [path.rpartition("/")[2] for path in run.change.markers] == [
        "_hidden.csv.processed",
        "new.csv.processed",
    ]


def test_run_avoids_listing_all_landing_and_store_partitions(job, make_store, raw_path):
    make_store(model.enrich(ROWS))
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    with (
        mock.patch.object(SessionStore, "folders", side_effect=AssertionError),
        mock.patch.object(LandingArea, "days", side_effect=AssertionError),
    ):
        assert job.run(RUN_DATE).check.n_rows == len(ROWS)


def test_unbalanced_quotes_do_not_drop_valid_rows_or_add_spurious_rows(job, raw_path):
    # The malformed lines are synthetic test data.
    valid_rows = [(f"d{i}", PREVIOUS_NOON_MS, "a", "p") for i in range(1000)]
    mixed_rows = [
        ("d", PREVIOUS_NOON_MS, '"a', "p"),
        *valid_rows,
        ("d", PREVIOUS_NOON_MS, "a", 'tv 55"'),
    ]
    mixed_file = write_landing_csv(raw_path, RUN_DATE, "between.csv", mixed_rows)
    multiline_file = write_landing_csv(
        raw_path,
        RUN_DATE,
        "beside.csv",
        [mixed_rows[0], ('"two\nlines"', PREVIOUS_NOON_MS, "a", "p"), mixed_rows[-1]],
    )
    assert job.run(RUN_DATE).check.files == {
        f"file:{mixed_file}": (1000, 2),
        f"file:{multiline_file}": (1, 2),
    }
    assert to_multiset(job.store.read()) == to_multiset(
        model.enrich([*valid_rows, ("two\nlines", PREVIOUS_NOON_MS, "a", "p")])
    )


def test_parses_long_headers_and_headers_after_blank_lines(job, raw_path):
    padded_file = write_landing_csv(raw_path, RUN_DATE, "late.csv", ROWS[:1])
    padded_file.write_text("\r\n" * 20_000 + padded_file.read_text())
    padded_file.with_name("long.csv").write_text(
        f"device_id,{'x' * 40_000},timestamp,event,product\nd,,{PREVIOUS_NOON_MS},a,p\n"
    )
    job.run(RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS[:2]))


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("device,timestamp,event,product\nd,1,a,p\n", "lacks device_id"),
        ("device_id,timestamp,event,product,Event\n", "repeats event"),
        ("device_id,timestamp,event,product,x\rd,1,a,p,x\r", "carriage returns"),
        (
            'device_id,timestamp,event,product\nd,1,a,"p\nd,2,a,p\nd,3,a,tv 55"\n',
            "two quotes",
        ),
    ],
)
def test_unreadable_file_fails_run_and_stays_unprocessed_until_fixed(
    job, raw_path, tmp_path, text, fault
):
    write_landing_csv(raw_path, RUN_DATE, "good.csv", ROWS)
    malformed_file = write_landing_csv(raw_path, RUN_DATE, "bad.csv", [])
    malformed_file.write_bytes(text.encode())
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(UnreadableFilesError, match=rf"bad\.csv: .*{fault}") as exc_info:
        job.run(RUN_DATE)
    assert set(tmp_path.rglob("*")) == paths_before

    job.run(RUN_DATE, without=exc_info.value.faults)
    assert list(job.landing.unprocessed(RUN_DATE)) == [f"file:{malformed_file}"]
    write_landing_csv(raw_path, RUN_DATE, "bad.csv", ROWS[:1])
    job.run(RUN_DATE)
    assert job.store.read().count() == len(ROWS) + 1


@pytest.mark.parametrize("kind", ["files", "lines", "profiles"])
def test_retrying_crashed_run_without_markers_does_not_duplicate_rows(
    spark, job, raw_path, tmp_path, kind
):
    def run():
        if kind == "files":
            enrich_files(spark, [str(file)], [], job.store.path)
        elif kind == "lines":
            ingest_lines(
                read_lines(spark, [str(file)]),
                job.store,
                get_quarantine_table(spark, str(tmp_path / "bad")),
            )
        else:
            history_store = SessionStore(spark, str(tmp_path / "history"))
            run_profiles(
                job.landing.read([str(file)]),
                history_store,
                RUN_DATE,
                {"usual": job.config},
            )

    file = write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    with pytest.raises(SimulatedCrash), stop_at_move(1):
        run()
    run()
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS))
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS[:1])
    run()
    assert job.store.read().count() == len(ROWS) + 1


def test_file_is_processed_once_when_marker_path_is_a_directory(job, raw_path, caplog):
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS).with_name(
        "x.csv.processed"
    ).mkdir()
    job.run(RUN_DATE)
    job.run(RUN_DATE)
    assert job.store.read().count() == len(ROWS)
    assert "A folder is in the place of the marker" in caplog.text


def test_incomplete_rows_are_skipped_and_reported(job, raw_path, caplog):
    file = write_landing_csv(
        raw_path,
        RUN_DATE,
        "x.csv",
        [*ROWS, ("", PREVIOUS_NOON_MS, "", "p"), ("", PREVIOUS_NOON_MS, "a", "p")],
    )
    check = job.run(RUN_DATE).check
    assert (check.n_rows, check.bad_rows, check.bad_files) == (
        6,
        2,
        {f"file:{file}": {"device_id": 2, "event": 1}},
    )
    assert "2 of 6 rows" in caplog.text
    assert job.store.read().count() == len(ROWS)


def test_rejected_delivery_reports_errors_and_writes_nothing(
    spark, job, raw_path, tmp_path
):
    strict_job = DailyJob(spark, replace(job.config, refuse_incomplete=True))
    write_landing_csv(raw_path, RUN_DATE, "good.csv", ROWS)
    write_landing_csv(raw_path, RUN_DATE, "bad.csv", [("d", "", "a", "p")])
    write_landing_csv(raw_path, NEXT_DATE, "good.csv", ROWS[:1])
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(DeliveryRefusedError, match=r"bad\.csv: timestamp \(1\)$"):
        strict_job.backfill()
    assert set(tmp_path.rglob("*")) == paths_before

    assert list(strict_job.backfill(skip_refused=True)) == [NEXT_DATE]
    assert (
        strict_job.store.read().count(),
        len(strict_job.landing.unprocessed(RUN_DATE)),
    ) == (1, 2)


def test_failed_write_exposes_no_partial_output(job, raw_path, tmp_path):
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    files_before = list_visible_files(tmp_path)
    original_stage = SessionStore.stage

    def stage_with_task_failure(store, df):
        event = F.when(
            F.col("timestamp") < PREVIOUS_NOON_MS, F.raise_error(F.lit("disk lost"))
        ).otherwise(F.col("event"))
        return original_stage(
            store,
            df.repartition(8, "timestamp").withColumn("event", event),
            rebalance=False,
        )

    with pytest.raises(Exception, match="disk lost"), mock.patch.object(
        SessionStore, "stage", stage_with_task_failure
    ):
        job.run(RUN_DATE)
    assert list_visible_files(tmp_path) == files_before
    job.run(RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS))


@pytest.mark.parametrize("n_moves", range(4))
def test_retry_after_crash_during_commit_appends_exactly_once(job, raw_path, n_moves):
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    with pytest.raises(SimulatedCrash), stop_at_move(n_moves):
        job.run(RUN_DATE)
    job.run(RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS))
    assert not job.landing.unprocessed(RUN_DATE)


def test_retry_after_crash_before_marker_creation_does_not_duplicate_rows(
    job, raw_path
):
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    with pytest.raises(SimulatedCrash), mock.patch.object(
        Journal, "create_markers", side_effect=SimulatedCrash
    ):
        job.run(RUN_DATE)
    assert job.store.files() and job.landing.unprocessed(RUN_DATE)

    # Identical rows in a new file that arrives before the retry are legitimate duplicates and must be kept.
    write_landing_csv(raw_path, RUN_DATE, "y.csv", ROWS)
    job.run(RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS) * 2)
    assert not job.landing.unprocessed(RUN_DATE)


def test_only_first_concurrent_commit_succeeds(spark, job, raw_path):
    write_landing_csv(raw_path, RUN_DATE, "x.csv", ROWS)
    pending_run = job.prepare(RUN_DATE)
    DailyJob(spark, job.config).run(RUN_DATE)
    with pytest.raises(ConcurrentChangeError):
        job.store.journal.commit(pending_run.change)
    job.run(RUN_DATE)
    assert to_multiset(job.store.read()) == to_multiset(model.enrich(ROWS))


def test_backfill_resumes_from_first_unprocessed_date(job, raw_path, tmp_path):
    days = [RUN_DATE + timedelta(days=offset) for offset in range(3)]
    for i, day in enumerate(days):
        write_landing_csv(
            raw_path, day, "x.csv", [("d", PREVIOUS_NOON_MS + i * MINUTE_MS, "a", "p")]
        )
    assert list(job.backfill(days[0], days[0])) == days[:1]
    assert [run.check.n_rows for run in job.backfill(days[0], days[-1]).values()] == [
        0,
        1,
        1,
    ]
    assert to_multiset(job.store.read().select("session_id")) == {
        (f"d#p#{PREVIOUS_NOON_MS}",): 3
    }
    paths_before = set(tmp_path.rglob("*"))
    job.backfill()
    assert set(tmp_path.rglob("*")) == paths_before
