"""Tests for job configuration and the command-line interface."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from sessionweave import JobConfig, SessionRules, SessionStore
from sessionweave.catalog import DELIVERY_REPORTS, STORE_REPORTS
from sessionweave.cli import main
from sessionweave.config import read_settings
from sessionweave.plans.enrichment import DeliveryRefusedError
from sessionweave.scratch import scratch_folder
from tests.support import model
from tests.support.compare import to_multiset
from tests.support.model import MINUTE_MS
from tests.support.tables import PREVIOUS_NOON_MS, RUN_DATE, write_landing_csv


@pytest.fixture
def run(spark, monkeypatch, tmp_path, store_path):
    """Return a CLI runner whose config file sets the test paths and a one-minute session gap."""
    monkeypatch.setattr("sessionweave.cli.build_session", lambda master: spark)
    config_path = tmp_path / "job.toml"
    config_path.write_text(
        f'raw_path = "{tmp_path / "raw"}"\nstore_path = "{store_path}"\ngap_minutes = 1\n'
    )
    return lambda *args: main([*map(str, args), "--config", str(config_path)])


def test_example_config_matches_defaults():
    assert (
        JobConfig.from_settings(
            read_settings(Path(__file__).parents[1] / "job.example.toml")
        )
        == JobConfig()
    )


def test_null_settings_fall_back_to_defaults():
    config = JobConfig.from_settings(
        {"gap_minutes": None, "lookback_days": 0, "user_events": ["b", None, "a", "b"]}
    )
    assert config == JobConfig(lookback_days=0, rules=SessionRules(5, ("a", "b")))


@pytest.mark.parametrize("settings", [{"gap_minute": 5}, {"user_events": "abc"}])
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        JobConfig.from_settings(settings)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "test")
    spark_stub = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert scratch_folder(spark_stub, "test").startswith(
        "hdfs:///shared/sessionweave/test-"
    )


def test_daily_run_sessionizes_generated_logs(spark, run, store_path):
    run("generate", RUN_DATE, "--rows", 2_000)
    run("daily", RUN_DATE)
    store = SessionStore(spark, str(store_path))
    rows = store.read().collect()
    assert (len(rows), store.folders()) == (2_000, ["year=2021/month=04/day=13"])
    assert to_multiset(rows) == to_multiset(model.enrich(rows))


def test_flags_override_config_file(run, make_store, tmp_path):
    write_landing_csv(
        tmp_path / "raw",
        RUN_DATE,
        "x.csv",
        [
            ("d", PREVIOUS_NOON_MS, "a", "p"),
            ("d", PREVIOUS_NOON_MS + 2 * MINUTE_MS, "a", "p"),
        ],
    )
    run("backfill", RUN_DATE, RUN_DATE)
    assert len(to_multiset(make_store().read().select("session_id"))) == 2
    run("repair", "--gap-minutes", 2, "--since", RUN_DATE)
    assert len(to_multiset(make_store().read().select("session_id"))) == 2
    run("repair", "--gap-minutes", 2)
    assert len(to_multiset(make_store().read().select("session_id"))) == 1


def test_ingestion_and_maintenance_commands(spark, run, make_store, tmp_path):
    def write_input_file(file_name, offset_minutes):
        return write_landing_csv(
            tmp_path / "raw",
            RUN_DATE,
            file_name,
            [("d", PREVIOUS_NOON_MS + offset_minutes * MINUTE_MS, "a", "p"), ("bad",)],
        )

    run("enrich", write_input_file("first.txt", 0))
    run(
        "ingest-text",
        write_input_file("text.txt", 1),
        "--quarantine",
        tmp_path / "quarantine",
    )
    write_input_file("head.csv", -1)
    run("insert-missing", RUN_DATE)
    for _ in range(2):
        run("merge-late", RUN_DATE)
    assert to_multiset(make_store().read().select("session_id")) == {
        (f"d#p#{PREVIOUS_NOON_MS - MINUTE_MS}",): 4
    }
    run("dedup")
    run("compact")
    assert (make_store().read().count(), len(make_store().files())) == (3, 1)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "quarantine")).select("line", "reason")
    ) == {("bad", "field_count"): 1}


def test_delivery_can_be_partially_ingested_rolled_back_and_archived(
    spark, run, make_store, tmp_path
):
    write_landing_csv(
        tmp_path / "raw",
        RUN_DATE,
        "x.csv",
        [("d", PREVIOUS_NOON_MS, "a", "p"), ('""', PREVIOUS_NOON_MS, "a", "p")],
    )
    deferred_file = write_landing_csv(
        tmp_path / "raw", RUN_DATE, "y.csv", [("d", 0, "a", "p")]
    )
    steps = [
        (["daily", RUN_DATE, "--without", deferred_file, "--strict-lines"], 1),
        (["withdraw", RUN_DATE], 0),
        (["daily", RUN_DATE], 3),
        (["archive", RUN_DATE, "--archive", tmp_path / "archive"], 2),
    ]
    for command, n_rows in steps:
        run(*command)
        assert make_store().read().count() == n_rows
    assert SessionStore(spark, str(tmp_path / "archive")).days() == [model.EPOCH]


@pytest.mark.parametrize("command", ["daily", "merge-late", "insert-missing", "enrich"])
def test_ingestion_commands_can_reject_delivery_with_missing_fields(
    run, store_path, tmp_path, command
):
    input_file = write_landing_csv(
        tmp_path / "raw",
        RUN_DATE,
        "x.csv",
        [("d", PREVIOUS_NOON_MS, "a", "p"), ("d", PREVIOUS_NOON_MS, "", "p")],
    )
    with pytest.raises(DeliveryRefusedError):
        run(
            command,
            input_file if command == "enrich" else RUN_DATE,
            "--refuse-incomplete",
        )
    assert list(input_file.parent.iterdir()) == [input_file] and not store_path.exists()


def test_finish_stream_flushes_buffered_rows(run, make_store, store_path, tmp_path):
    write_landing_csv(
        tmp_path / "raw", RUN_DATE, "x.csv", [("d", PREVIOUS_NOON_MS, "a", "p")]
    )
    for command, n_rows in (
        (["stream", "enrich"], 0),
        (["finish-stream"], 1),
        (["finish-stream"], 1),
    ):
        run(*command, "--output", store_path, "--state", tmp_path / "state")
        assert make_store().read().count() == n_rows


@pytest.mark.parametrize(
    ("job", "table", "n_rows"),
    [
        ("ingest", "accepted", 2),
        ("frozen-history", "", 2),
        ("dedup", "", 2),
        ("enrich", "", 1),
        ("closed-sessions", "", 1),
        ("latest-sessions", "", 1),
        ("activity", "", 2),
    ],
)
def test_stream_commands(spark, run, tmp_path, job, table, n_rows):
    write_landing_csv(
        tmp_path / "raw", RUN_DATE, "x.csv", [("d", PREVIOUS_NOON_MS, "a", "p")]
    )
    write_landing_csv(
        tmp_path / "raw",
        RUN_DATE.replace(day=24),
        "x.csv",
        [("d", PREVIOUS_NOON_MS + 10 * model.DAY_MS, "a", "p")],
    )
    run("stream", job, "--output", tmp_path / "output", "--state", tmp_path / "state")
    assert spark.read.parquet(str(tmp_path / "output" / table)).count() == n_rows


@pytest.mark.parametrize("name", [*STORE_REPORTS, *DELIVERY_REPORTS])
def test_reports_handle_missing_input_directories(run, capsys, name):
    run("report", name)
    assert capsys.readouterr().out.startswith("+-")


@pytest.mark.parametrize(
    ("name", "day"),
    [("durations", model.epoch_ms_to_date(PREVIOUS_NOON_MS)), ("sessions", RUN_DATE)],
)
def test_report_applies_date_range_and_configured_rules(
    spark, run, tmp_path, name, day
):
    write_landing_csv(
        tmp_path / "raw",
        RUN_DATE,
        "x.csv",
        [
            ("d", PREVIOUS_NOON_MS, "a", "p"),
            ("d", PREVIOUS_NOON_MS + 2 * MINUTE_MS, "a", "p"),
        ],
    )
    write_landing_csv(
        tmp_path / "raw",
        RUN_DATE.replace(day=24),
        "x.csv",
        [("d", PREVIOUS_NOON_MS + 10 * model.DAY_MS, "a", "q")],
    )
    run("backfill", RUN_DATE, RUN_DATE.replace(day=24))
    run("report", name, "--first", day, "--last", day, "--output", tmp_path / "report")
    report_df = spark.read.parquet(str(tmp_path / "report")).withColumnRenamed(
        "session_no", "n_sessions"
    )
    assert to_multiset(report_df.groupBy("product").max("n_sessions")) == {("p", 2): 1}


@pytest.mark.usefixtures("run")
def test_query_command_writes_parquet(spark, small, tmp_path):
    main(["query", "hot_session_keys", small, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 100
