"""Detect hot keys, the few keys with too many rows for a single task.

Whether a key is hot only affects how its rows are partitioned. Every row is processed either way,
with the same result, so detection can be approximate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.sessionweave.hotKeyRows"
"""Spark session config key for the row count above which a key is considered hot."""

_DEFAULT_HOT_KEY_ROWS = 100_000
_MAX_HOT_KEYS = 20_000

# Expected sample size for a key at the threshold, which estimates its row count to within about five percent.
_SAMPLES_AT_THRESHOLD = 400


def hot_key_condition(df: DataFrame, keys: list[str]) -> Column | None:
    """Return a predicate that is true for rows with a hot key and false otherwise, or None if no key is hot."""
    key_hash = F.xxhash64(*keys)
    hot_hashes = find_hot_key_hashes(df, key_hash, _MAX_HOT_KEYS)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def find_hot_key_hashes(df: DataFrame, key_hash: Column, max_keys: int) -> list[int]:
    """Return the hashes of the most frequent hot keys, using one sampled scan with minimal shuffle.

    ``max_keys`` caps the size of the list sent to tasks. Any key beyond the cap accounts for at most about
    ``1 / max_keys`` of the rows.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = _SAMPLES_AT_THRESHOLD / max(threshold, _SAMPLES_AT_THRESHOLD)
    top_keys = (
        df.sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
        .filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(max_keys)
    )
    return [row.key_hash for row in top_keys]
