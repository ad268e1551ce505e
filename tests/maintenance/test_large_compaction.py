"""Tests for compacting a daily partition that is too large to sort in one task."""

from sessionweave.maintenance import compaction
from sessionweave.schema import SESSION_LOG_SCHEMA
from sessionweave.scratch import SMALL_INPUT_SETTING
from tests.support.compare import to_multiset
from tests.support.work import measured


def test_compacts_large_partition_into_one_file_of_independently_sorted_runs(
    spark, configure, make_store, monkeypatch
):
    configure({SMALL_INPUT_SETTING: 0})
    monkeypatch.setattr(compaction, "_ROWS_PER_STRETCH", 100)
    monkeypatch.setattr(compaction, "_ROWS_PER_TASK", 5_000, raising=False)
    store = make_store()
    df = (
        spark.range(10_000)
        .selectExpr("string(id % 97)", "id", "'a'", "'p'", "'S'")
        .toDF(*SESSION_LOG_SCHEMA.names)
    )
    for _ in range(2):
        store.append(df)
    with measured(spark) as metrics:
        compaction.compact_store(store)
    stored_rows = store.read().collect()
    assert 0 < metrics.held_rows <= 5_000
    assert (len(store.files()), to_multiset(stored_rows)) == (
        1,
        to_multiset(df.union(df)),
    )
    assert (
        sum(
            next_row < row
            for row, next_row in zip(stored_rows, stored_rows[1:], strict=False)
        )
        == 3
    )

    partition_ids = compaction.split_into_small_partitions(store.read()).selectExpr(
        "spark_partition_id()"
    )
    assert (
        to_multiset(partition_ids).total() == 20_000
        and max(to_multiset(partition_ids).values()) < 7_500
    )
