"""Skew-resistant interval and lookup joins.

Both join on a 64-bit hash of the key and verify the key itself with a range condition, so collisions cannot
change the result. This lets Spark use radix sort instead of string comparisons. Because no aggregation is
partitioned by that hash, both sides also come directly from a shuffle, which adaptive query execution (AQE)
requires to split a skewed partition. Join keys must have the same types on both sides.

AQE detects skew by compressed size, so it misses millions of duplicates of one row. Set ``salted`` for inputs
that are read directly from a table and may contain such duplicates. This costs one scan to detect hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.bins import bin_index, bins_between
from sessionweave.operators.hot_keys import find_hot_key_hashes
from sessionweave.scratch import is_small_input
from sessionweave.spark import get_shuffle_partitions

_MAX_SALTED_KEYS = 1_000


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    bin_ms: int,
    at: str = "timestamp",
    how: str = "inner",
    salted: bool = False,
) -> DataFrame:
    """Join each point to the intervals with the same key where ``from_ms <= at <= to_ms``.

    Each interval is exploded into one row per time bin it overlaps. This turns the range join into an
    equi-join that compares a point only with the intervals in its bin, and distributes a hot key across
    its bins. Choose ``bin_ms`` so that each bin holds few intervals per key.

    The result has the columns of ``points``, followed by those of ``intervals`` except its keys and bounds.
    """

    def build_range_key(time_col: str) -> Column:
        return F.struct(*keys, F.col(time_col).cast("long").alias("instant"))

    left = points.withColumn("row_hash", F.xxhash64(*keys, bin_index(at, bin_ms)))
    right = (
        intervals.withColumn("bin", F.explode(bins_between("from_ms", "to_ms", bin_ms)))
        .withColumn("partner_hash", F.xxhash64(*keys, "bin"))
        .withColumns(
            {
                "from_place": build_range_key("from_ms"),
                "to_place": build_range_key("to_ms"),
            }
        )
        .drop(*keys, "bin", "from_ms", "to_ms")
    )
    in_interval = build_range_key(at).between(F.col("from_place"), F.col("to_place"))
    return _join_on_hash(left, right, in_interval, how, salted).drop(
        "from_place", "to_place"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    salted: bool = False,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` table with one row per key. Key comparison is null-safe."""
    key, key_hash = F.struct(*keys), F.xxhash64(*keys)
    right = lookup.withColumns({"partner_hash": key_hash, "partner_key": key}).drop(
        *keys
    )
    keys_match = key.between(F.col("partner_key"), F.col("partner_key"))
    return _join_on_hash(
        df.withColumn("row_hash", key_hash), right, keys_match, how, salted
    ).drop("partner_key")


def _join_on_hash(
    left: DataFrame, right: DataFrame, condition: Column, how: str, salted: bool
) -> DataFrame:
    if salted and not is_small_input(left):
        left, right = _salt_hot_hashes(left, right)
    left_hash = F.col("row_hash")
    right_hash = F.col("partner_hash")
    join_conditions = [left_hash == right_hash, condition]
    if how == "inner":
        # An inner join would let Spark broadcast the left side, whose files can be small despite a large row count.
        joined = left.join(right, join_conditions, "left").filter(
            left_hash.eqNullSafe(right_hash)
        )
    else:
        joined = left.join(right, join_conditions, how)
    return joined.drop("row_hash", "partner_hash")


def _salt_hot_hashes(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt hot key hashes in ``left`` by input partition id, and replicate matching ``right`` rows for every salt.

    Unlike a random salt, this sends a row to the same shuffle partition when its task is retried.
    """
    left_hash = F.col("row_hash")
    right_hash = F.col("partner_hash")
    hot_hashes = find_hot_key_hashes(left, left_hash, _MAX_SALTED_KEYS)
    if not hot_hashes:
        return left, right
    n_salts = get_shuffle_partitions(left.sparkSession)
    salt = F.when(
        left_hash.isin(hot_hashes), F.spark_partition_id() % n_salts
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(right_hash.isin(hot_hashes), n_salts - 1).otherwise(0)
    )
    replicated = right.withColumn("salt", F.explode(all_salts))
    return (
        left.withColumn("row_hash", left_hash.bitwiseXOR(salt)),
        replicated.withColumn(
            "partner_hash", right_hash.bitwiseXOR(F.col("salt"))
        ).drop("salt"),
    )
