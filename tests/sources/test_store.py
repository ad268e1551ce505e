"""Tests for the session store's partition layout and recovery from interrupted commits."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sessionweave.schema import SESSION_LOG_SCHEMA
from sessionweave.sources.journal import UnfinishedChangeError
from tests.support import model
from tests.support.compare import to_multiset, list_visible_files
from tests.support.faults import SimulatedCrash, stop_at_move
from tests.support.tables import RUN_DATE


def make_session_row(day, session_id="S"):
    return ("d", model.start_of_day_ms(day), "a", "p", session_id)


def test_rows_are_partitioned_by_zero_padded_utc_date(make_store):
    store = make_store(
        [("d", ts, "a", "p", "S") for ts in (-1, 0, model.DAY_MS - 1, model.DAY_MS)]
    )
    assert store.folders() == [
        "year=1969/month=12/day=31",
        "year=1970/month=01/day=01",
        "year=1970/month=01/day=02",
    ]
    partitioned_df = store.read_files(store.files())
    assert to_multiset(partitioned_df.filter("timestamp = 0")) == {
        ("d", 0, "a", "p", "S", "1970", "01", "01"): 1
    }


def test_out_of_range_timestamps_are_stored_in_boundary_partitions(make_store):
    rows = [("d", ts, "a", "p", "S") for ts in (-(2**63), 2**63 - 1)]
    store = make_store(rows)
    assert (store.days(), to_multiset(store.read())) == (
        [date.min, date.max],
        to_multiset(rows),
    )


def test_lookback_prunes_partitions_outside_window(make_store):
    days = {
        days_ago: RUN_DATE - timedelta(days=days_ago) for days_ago in (7, 6, 1, 0, -1)
    }
    history_df = make_store([make_session_row(day) for day in days.values()]).lookback(
        RUN_DATE, 6
    )
    assert to_multiset(history_df) == to_multiset(
        [make_session_row(days[6]), make_session_row(days[1])]
    )
    assert len(history_df.inputFiles()) == 2


def test_reads_ignore_files_not_matching_partition_layout(make_store, store_path):
    store = make_store([make_session_row(date(2021, 4, 13))])
    partition_dir = store_path / "year=2021/month=04/day=13"
    parquet_bytes = next(partition_dir.glob("*.parquet")).read_bytes()
    unpadded_dir = store_path / "year=2021/month=4/day=12"
    for invalid_path in (
        partition_dir / "copy.parquet.tmp",
        partition_dir / "nested/x.parquet",
        unpadded_dir / "x.parquet",
    ):
        invalid_path.parent.mkdir(parents=True, exist_ok=True)
        invalid_path.write_bytes(parquet_bytes)
    assert store.lookback(RUN_DATE, 6).count() == store.read().count() == 1


def test_missing_store_reads_as_empty(make_store):
    store = make_store()
    assert (
        store.lookback(RUN_DATE, 6),
        store.read().count(),
        store.read().columns,
    ) == (None, 0, SESSION_LOG_SCHEMA.names)


def test_named_append_is_idempotent(spark, make_store):
    store = make_store()
    for _ in range(2):
        store.append(
            spark.createDataFrame([make_session_row(RUN_DATE)], SESSION_LOG_SCHEMA),
            name="../monday: first",
        )
    assert store.read().count() == 1


def test_large_partition_is_written_by_multiple_tasks(spark, configure, make_store):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    df = spark.range(40_000, numPartitions=8).select(
        F.lit("d"), "id", F.lit("a"), F.lit("p"), F.lit("S")
    )
    assert len(make_store().append(df.toDF(*SESSION_LOG_SCHEMA.names)).files) > 2


@pytest.mark.parametrize("n_moves", range(6))
def test_partition_overwrite_is_atomic_when_interrupted(
    spark, make_store, store_path, n_moves
):
    days = [RUN_DATE, RUN_DATE + timedelta(days=1)]
    old_rows, new_rows = (
        [make_session_row(day, session_id) for day in days]
        for session_id in ("old", "new")
    )
    store = make_store(old_rows)
    old_files = list_visible_files(store_path)
    change = store.retire_days(days) + store.stage(
        spark.createDataFrame(new_rows, SESSION_LOG_SCHEMA)
    )
    with pytest.raises(SimulatedCrash), stop_at_move(n_moves):
        store.journal.commit(change)

    # The first move records the change in the journal.
    if n_moves == 0:
        assert list_visible_files(store_path) == old_files
    else:
        with pytest.raises(UnfinishedChangeError):
            store.read()
    store.journal.recover()
    assert to_multiset(store.read()) == to_multiset(new_rows if n_moves else old_rows)
    assert {path.name for path in store_path.rglob("*.parquet")} >= {
        name.rpartition("/")[2] for name in old_files
    }


def test_recovery_completes_partial_directory_rename(spark, make_store):
    store = make_store(
        [make_session_row(RUN_DATE, "old")], [make_session_row(RUN_DATE, "older")]
    )
    change = store.retire_days([RUN_DATE]) + store.stage(
        spark.createDataFrame([make_session_row(RUN_DATE, "new")], SESSION_LOG_SCHEMA)
    )
    store.journal.record(change)
    (backup_dir,) = change.retire.values()
    store.fs.move(store.files()[0], f"{backup_dir}/moved.parquet")
    store.journal.recover()
    assert to_multiset(store.read()) == to_multiset([make_session_row(RUN_DATE, "new")])
