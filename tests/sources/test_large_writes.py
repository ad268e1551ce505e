"""Tests for writing large inputs partitioned by date without buffering rows in a task."""

import pytest

from sessionweave.schema import SESSION_LOG_SCHEMA
from sessionweave.scratch import SMALL_INPUT_SETTING
from tests.support.compare import to_multiset
from tests.support.model import DAY_MS
from tests.support.work import measured


def create_multi_day_df(spark, n_days):
    df = spark.range(5_000, numPartitions=2).selectExpr(
        "string(id)", f"id % {n_days} * {DAY_MS}", "'a'", "'p'", "'S'"
    )
    return df.toDF(*SESSION_LOG_SCHEMA.names)


@pytest.mark.parametrize("rebalance", [True, False])
def test_writes_date_partitions_without_sorting(
    spark, configure, make_store, rebalance
):
    configure({SMALL_INPUT_SETTING: 0})
    store = make_store()
    df = create_multi_day_df(spark, 5)
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        store.journal.commit(store.stage(df, rebalance))
    assert metrics.held_rows == 0
    assert (len(store.days()), to_multiset(store.read()), spark.conf.getAll) == (
        5,
        to_multiset(df),
        original_conf,
    )


def test_task_can_write_more_date_partitions_than_open_file_limit(
    spark, configure, make_store
):
    configure({SMALL_INPUT_SETTING: 0})
    store = make_store()
    df = create_multi_day_df(spark, 40)
    store.journal.commit(store.stage(df, rebalance=False))
    assert (len(store.days()), to_multiset(store.read())) == (40, to_multiset(df))
