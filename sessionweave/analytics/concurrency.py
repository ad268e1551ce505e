"""Reports on concurrent and closely spaced sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.bins import bin_index
from sessionweave.functions.epoch import (
    MS_PER_DAY,
    MS_PER_MINUTE,
    days_between,
    midnight_ms,
    utc_date,
)
from sessionweave.operators.joins import interval_join
from sessionweave.operators.spans import find_sessions, session_bin_ms, session_end

_SWEEP_BLOCK_MS = 5 * MS_PER_MINUTE


def peak_concurrency(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return the open session count, peak concurrency and earliest peak time per product and day.

    Runs a sweep line over session starts and ends within blocks of a few minutes. Each block yields its net
    change and local peak; offsetting the local peaks by each block's starting concurrency gives the daily peak.
    """
    keys = ["product", "open_date"]
    midnight = midnight_ms(F.col("open_date"))
    end = F.col("end_ms")

    def build_delta(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("at_ms"), F.lit(delta).alias("delta"))

    start_delta = build_delta(F.greatest("start_ms", midnight), 1)
    end_delta = F.when(end < midnight + (MS_PER_DAY - 1), build_delta(end + 1, -1))
    deltas_df = (
        find_sessions(logs, rules)
        .withColumn("end_ms", session_end(rules))
        .withColumn(
            "open_date", F.explode(days_between(utc_date("start_ms"), utc_date(end)))
        )
        .select(*keys, F.inline(F.array(start_delta, end_delta)))
        .filter(F.col("at_ms").isNotNull())
        .groupBy(*keys, "at_ms")
        .agg(
            F.sum("delta").alias("delta"),
            F.count_if(F.col("delta") > 0).alias("opened"),
        )
    )

    # The max struct has the highest concurrency, with ties broken by earliest timestamp.
    peak = F.max(
        F.struct("level", F.bitwise_not("at_ms").alias("earliness"), "at_ms")
    ).alias("peak")
    blocks_df = (
        deltas_df.withColumn("block", bin_index("at_ms", _SWEEP_BLOCK_MS))
        .withColumn(
            "level",
            F.sum("delta").over(Window.partitionBy(*keys, "block").orderBy("at_ms")),
        )
        .groupBy(*keys, "block")
        .agg(F.sum("delta").alias("delta"), F.sum("opened").alias("opened"), peak)
    )
    block_offset = F.sum("delta").over(
        Window.partitionBy(*keys).orderBy("block")
    ) - F.col("delta")
    return (
        blocks_df.withColumns(
            {"level": block_offset + F.col("peak.level"), "at_ms": F.col("peak.at_ms")}
        )
        .groupBy(keys)
        .agg(F.sum("opened").alias("n_sessions"), peak)
        .select(
            *keys,
            "n_sessions",
            F.col("peak.level").alias("peak_sessions"),
            F.col("peak.at_ms").alias("peak_ms")
        )
    )


def product_overlap(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return the count and total duration of same-device session overlaps for each product pair.

    Two intervals overlap if and only if the later start falls within the other interval. Each start is therefore
    joined only to the same device's intervals that contain it, so non-overlapping sessions are never paired.
    """
    sessions_df = find_sessions(logs, rules)
    intervals_df = sessions_df.select(
        "device_id",
        F.col("start_ms").alias("from_ms"),
        F.col("last_user_ms").alias("to_ms"),
        F.struct("product", "start_ms", "last_user_ms").alias("other"),
    )
    product = F.col("product")
    start = F.col("start_ms")
    other = F.col("other")
    # Sessions with the same start match in both directions; break the tie by product to count each pair once.
    is_later = (start > other["start_ms"]) | (product > other["product"])
    return (
        interval_join(
            sessions_df,
            intervals_df,
            ["device_id"],
            session_bin_ms(rules),
            at="start_ms",
        )
        .filter(is_later)
        .groupBy(
            F.least(product, other["product"]).alias("product_a"),
            F.greatest(product, other["product"]).alias("product_b"),
        )
        .agg(
            F.count("*").alias("n_overlaps"),
            F.count_distinct("device_id").alias("n_devices"),
            F.sum(F.least("last_user_ms", other["last_user_ms"]) - start).alias(
                "overlap_ms"
            ),
        )
    )


def device_visits(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per *visit*: a device's user events sessionized across all products.

    Activity in several products produces separate sessions but a single visit. Each row has the visit's time range,
    its session and product counts, and the ``entry_product`` it started in (the smallest value in case of a tie).
    """
    visits_df = find_sessions(logs.withColumn("product", F.lit("")), rules).select(
        "device_id",
        F.col("start_ms").alias("from_ms"),
        F.col("last_user_ms").alias("to_ms"),
        F.col("start_ms").alias("visit_ms"),
    )
    return (
        interval_join(
            find_sessions(logs, rules),
            visits_df,
            ["device_id"],
            session_bin_ms(rules),
            at="start_ms",
        )
        .groupBy("device_id", "visit_ms")
        .agg(
            F.max("last_user_ms").alias("last_user_ms"),
            F.count("*").alias("n_sessions"),
            F.count_distinct("product").alias("n_products"),
            F.min(F.struct("start_ms", "product"))["product"].alias("entry_product"),
        )
        .withColumnRenamed("visit_ms", "start_ms")
    )
