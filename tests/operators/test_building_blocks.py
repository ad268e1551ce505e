"""Tests for the generic operators, compared against naive reference implementations."""

import random
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import functions as F

from sessionweave.operators.components import find_connected_components
from sessionweave.operators.copies import collapse_duplicates, expand_duplicates
from sessionweave.operators.hot_keys import HOT_KEY_ROWS_SETTING, hot_key_condition
from sessionweave.operators.joins import interval_join, lookup_join
from sessionweave.operators.retime import retime
from sessionweave.operators.scans import (
    assign_overlapping_blocks,
    with_previous,
    with_running_total,
)
from sessionweave.schema import RAW_LOG_SCHEMA
from sessionweave.scratch import materialize
from tests.support import model
from tests.support.compare import to_multiset, get_final_adaptive_plan


def test_expand_duplicates_spreads_large_group_across_partitions(spark):
    df = spark.range(250_001).select((F.col("id") > 0).alias("is_flood"))
    expanded_df = expand_duplicates(collapse_duplicates(df), spread_by=["is_flood"])
    copy_stats_df = expanded_df.groupBy("is_flood").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert to_multiset(copy_stats_df) == to_multiset(
        [(False, 1, 1, 0), (True, 250_000, 250_000, 249_999)]
    )
    assert (
        expanded_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 125_000
    )


def test_hot_key_condition_matches_all_rows_of_keys_above_threshold(spark, configure):
    df = spark.createDataFrame(
        [("hot",)] * 4 + [("warm",)] * 3 + [(None,)], "key string"
    )
    assert hot_key_condition(df, ["key"]) is None
    configure({HOT_KEY_ROWS_SETTING: 3})
    is_hot = hot_key_condition(df, ["key"])
    non_hot_df = df.filter(~is_hot)
    hot_df = df.filter(is_hot)
    assert (to_multiset(non_hot_df), to_multiset(hot_df)) == (
        {("warm",): 3, (None,): 1},
        {("hot",): 4},
    )


def test_interval_join_matches_each_containing_interval_once(spark):
    rng = random.Random(0)
    points = [(rng.choice("xy"), rng.randint(-60, 60)) for _ in range(200)]
    starts = [rng.randint(-60, 60) for _ in range(30)]
    intervals = [
        (rng.choice("xy"), start, start + rng.randint(0, 25), name)
        for name, start in enumerate(starts)
    ]
    joined_df = interval_join(
        spark.createDataFrame(points, ["key", "timestamp"]),
        spark.createDataFrame(intervals, ["key", "from_ms", "to_ms", "name"]),
        ["key"],
        bin_ms=7,
    )
    assert to_multiset(joined_df) == to_multiset(
        (k, ts, name)
        for k, ts in points
        for key, low, high, name in intervals
        if k == key and low <= ts <= high
    )


def test_joins_handle_key_hash_collisions(spark):
    # xxhash64 skips nulls, so these two keys collide.
    df = spark.createDataFrame(
        [("x", None, 0), (None, "x", 0)], "left string, right string, timestamp bigint"
    )
    join_keys = ["left", "right"]
    assert df.select(F.xxhash64(*join_keys)).distinct().count() == 1
    lookup_df = df.select(*join_keys, F.col("left").isNull().alias("name"))
    intervals_df = lookup_df.withColumns(
        {"from_ms": F.lit(-1).cast("long"), "to_ms": F.lit(1).cast("long")}
    )
    expected = to_multiset([("x", None, 0, False), (None, "x", 0, True)])
    assert (
        to_multiset(lookup_join(df, lookup_df, join_keys))
        == to_multiset(interval_join(df, intervals_df, join_keys, bin_ms=4))
        == expected
    )


def test_lookup_join_does_not_broadcast_left_side(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    joined_df = lookup_join(spark.range(-1, 2), spark.range(10_000), ["id"])
    assert "Broadcast" not in get_final_adaptive_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset([(0,), (1,)])


def test_overlapping_blocks_cover_lookback_window_of_each_row(spark):
    block_rows = assign_overlapping_blocks(
        spark.range(-100, 100).toDF("timestamp"), reach_ms=5
    ).collect()
    block_members = {(row.block, row.timestamp) for row in block_rows}
    primary_rows = [row for row in block_rows if not row.is_borrowed]
    assert sorted(row.timestamp for row in primary_rows) == list(range(-100, 100))
    assert all(
        (row.block, max(row.timestamp - lookback_ms, -100)) in block_members
        for row in primary_rows
        for lookback_ms in range(6)
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(50))
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_adaptive_plan(joined_df)
    assert joined_df.filter("count = 19950").count() == 19_950


def test_lag_and_running_total_span_block_boundaries(spark):
    rng = random.Random(0)
    series = {group: sorted(rng.sample(range(-200, 200), 40)) for group in "xy"}
    df = spark.createDataFrame(
        [(group, ts) for group in series for ts in series[group]], ["group", "at"]
    )
    block = F.floor(F.col("at") / 16)

    lagged_df = with_previous(df, ["group"], block, "at")
    assert to_multiset(lagged_df) == to_multiset(
        (g, *pair)
        for g, s in series.items()
        for pair in zip(s, [None, *s[:-1]], strict=True)
    )

    totals_df = with_running_total(df, ["group"], block, "at", "at")
    assert to_multiset(
        totals_df.select("group", "at", "running_total", "group_total")
    ) == to_multiset(
        (g, *pair, sum(s))
        for g, s in series.items()
        for pair in zip(s, accumulate(s), strict=True)
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_connected_components_of_long_chains(spark, shuffled):
    nodes = list(range(300))
    if shuffled:
        random.Random(0).shuffle(nodes)
    chains = [("x", nodes[:200]), ("x", nodes[200:]), ("y", nodes[150:250])]
    edges = [
        (graph, max(endpoints), min(endpoints))
        for graph, chain in chains
        for endpoints in zip(chain, chain[1:], strict=False)
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, ["graph", "high", "low"]), ["graph"]
    )
    assert to_multiset(components_df) == to_multiset(
        (graph, node, min(chain))
        for graph, chain in chains
        for node in sorted(chain)[1:]
    )


def test_retime_is_continuous_across_range_partitions_and_shuffles_once(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(0)
    timestamps = (
        [0] * 150
        + [rng.randint(-9_000, 9_000) for _ in range(300)]
        + [-(2**63), 2**63 - 1]
    )
    rows = sorted(
        ((f"d{rng.randint(0, 60)}", ts, "a", "p") for ts in timestamps),
        key=lambda row: (row[1], row[0]),
    )
    clamped_gaps = [
        min(max(next_row[1] - row[1], 1), 100)
        for row, next_row in zip(rows, rows[1:], strict=False)
    ]
    new_timestamps = accumulate(clamped_gaps, initial=0)
    expected = [
        (position, *row, ts)
        for position, (row, ts) in enumerate(zip(rows, new_timestamps, strict=True), 1)
    ]
    with mock.patch(
        "sessionweave.operators.retime.materialize", wraps=materialize
    ) as materialize_spy:
        assert to_multiset(
            retime(spark.createDataFrame(rows, RAW_LOG_SCHEMA), start=model.EPOCH)
        ) == to_multiset(expected)
    assert (
        get_final_adaptive_plan(materialize_spy.call_args.args[0]).count("Exchange ")
        == 1
    )
