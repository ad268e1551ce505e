"""Assign rows to shards using weighted rendezvous hashing.

Each shard samples an exponential waiting time from the hash of its id and the row's key, with its weight as the rate.
The row goes to the shard with the shortest time (Schindelhauer and Schomaker, "Weighted Distributed Hash Tables",
2005). Samples are independent across shards, so adding a shard or increasing its weight only moves rows into that
shard, and removing a shard only reassigns its own rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.reuse import let
from sessionweave.llm.frames import pack, unpack
from sessionweave.operators.copies import collapse_duplicates, expand_duplicates
from sessionweave.operators.scans import with_running_total

Weights = Mapping[int, float]

_FRACTION_BITS = 52
_SLICE_BITS = 12


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def assign_shard(key: Column, weights: Weights) -> Column:
    """Return the shard id for a key. Each shard receives keys in proportion to its weight.

    Keys are hashed as strings, so widening an integer column does not change assignments. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shard_ids = F.lit(list(weights)).alias("number")
    shards = F.arrays_zip(
        shard_ids, F.lit([float(weight) for weight in weights.values()]).alias("weight")
    )

    def score_shard(key_hash: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, shard["number"]), 64 - _FRACTION_BITS
        )
        wait_time = -F.log((bits + 0.5) / 2**_FRACTION_BITS) / shard["weight"]
        return F.struct(wait_time.alias("wait"), shard["number"].alias("number"))

    def select_shard(key_hash: Column) -> Column:
        return F.array_min(
            F.transform(shards, lambda shard: score_shard(key_hash, shard))
        )["number"]

    return let(F.xxhash64(key.cast("string")), select_shard)


def build_shard_manifest(df: DataFrame, key_col: str, weights: Weights) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slot order depends only on row values. Slots are numbered in slices after collapsing duplicate rows, so neither a
    large shard nor a hot key ends up in a single task. Rows are shuffled, so drop wide columns that the manifest does
    not need.

    Rows with the same key, including null, share a shard, and each duplicate row gets its own slot. Existing ``shard``
    and ``slot`` columns are overwritten.
    """
    deduplicated = collapse_duplicates(pack(df)).withColumns(
        {
            "shard": assign_shard(F.col("row")[key_col], weights),
            "place": F.xxhash64(F.to_json("row")),
        }
    )
    counted = with_running_total(
        deduplicated,
        ["shard"],
        F.shiftright("place", 64 - _SLICE_BITS),
        "place",
        "n_copies",
    )
    return unpack(
        expand_duplicates(counted, spread_by=["place"]),
        shard=F.col("shard"),
        slot=F.col("running_total") - F.col("copy_no") - 1,
    )


def find_reassigned_rows(
    df: DataFrame, key_col: str, old_weights: Weights, new_weights: Weights
) -> DataFrame:
    """Return the rows reassigned by a change of shards or weights, with their ``old_shard`` and new ``shard``."""
    assigned = df.withColumns(
        {
            "old_shard": assign_shard(F.col(key_col), old_weights),
            "shard": assign_shard(F.col(key_col), new_weights),
        }
    )
    return assigned.filter(F.col("old_shard") != F.col("shard"))


def write_shards(df: DataFrame, key_col: str, weights: Weights, path: str) -> None:
    """Write Parquet to new ``shard=N`` partition directories under ``path``. Large shards are split across tasks."""
    assigned = df.withColumn("shard", assign_shard(F.col(key_col), weights))
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
