"""Audits for devices whose clock skew or inconsistent ids cause incorrect session assignment."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import MAX_LATENESS_DAYS
from sessionweave.functions.epoch import lag_days
from sessionweave.operators.joins import lookup_join
from sessionweave.scratch import materialize


def wrong_clocks(
    logs: DataFrame, max_lateness_days: int = MAX_LATENESS_DAYS
) -> DataFrame:
    """Return devices with events dated after their arrival date or more than ``max_lateness_days`` before it.

    The streaming jobs skip such rows, and a daily run cannot continue their sessions beyond its lookback window. A
    ``fault_share`` near 1 suggests a misconfigured clock; a low value suggests a glitch or a long offline period.
    """
    lag = F.col("lag")
    return (
        logs.withColumn("lag", lag_days())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(lag < 0).alias("future_rows"),
            F.count_if(lag > max_lateness_days).alias("stale_rows"),
            F.min(lag).alias("min_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
        .withColumn(
            "fault_share",
            (F.col("future_rows") + F.col("stale_rows")) / F.col("n_rows"),
        )
        .filter(F.col("fault_share") > 0)
    )


def id_spellings(logs: DataFrame) -> DataFrame:
    """Return device ids that differ from another id only in ASCII case, surrounding spaces or leading zeros.

    Ids are compared byte by byte, so each variant is sessionized separately. ``usual_id`` is the most frequent
    variant, with ties broken by the smallest id; producers can be asked to use it as the canonical id.
    """
    lowercase_id = F.translate(
        F.trim("device_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    device_counts = logs.groupBy("device_id").agg(F.count("*").alias("n_rows"))
    variants = materialize(
        device_counts.withColumn("plain_id", F.ltrim(lowercase_id, F.lit("0"))),
        "device-ids",
    )
    canonical_id = F.min(F.struct((-F.col("n_rows")).alias("rarity"), "device_id"))[
        "device_id"
    ]
    variant_groups = variants.groupBy("plain_id").agg(
        canonical_id.alias("usual_id"), F.count("*").alias("n_spellings")
    )
    return lookup_join(
        variants, variant_groups.filter(F.col("n_spellings") > 1), ["plain_id"]
    ).drop("plain_id")
