"""Order-independent checksums for groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(columns: list[str]) -> Column:
    """Return an aggregate checksum that matches for groups with the same multiset of rows.

    The result is a struct of ``n_rows`` and two sums of independently seeded 64-bit row hashes. Sums allow
    partial aggregation before the shuffle. The probability of a collision on both is about 2**-128.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    inputs = [*(F.col(name).isNull() for name in columns), *columns]
    sums = (
        F.sum(F.xxhash64(F.lit(seed), *inputs).cast("decimal(20,0)")).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    )
    return F.struct(F.count("*").alias("n_rows"), *sums)
