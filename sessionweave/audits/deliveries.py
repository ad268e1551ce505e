"""Data quality checks on delivered logs: completeness, lateness, volume, duplicates and key skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.config import MAX_LATENESS_DAYS
from sessionweave.functions.digests import content_digest
from sessionweave.functions.epoch import days_between, utc_date
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.validation import NULL_COUNT_COLUMNS, count_missing_fields
from sessionweave.schema import LOG_COLUMNS, SESSION_KEY
from sessionweave.scratch import materialize


def completeness_by_day(raw_logs: DataFrame) -> DataFrame:
    """Count rows missing required fields (per field and overall) and the affected files, per arrival date."""
    count_cols = ["n_rows", *NULL_COUNT_COLUMNS.values(), "bad_rows"]
    return (
        count_missing_fields(raw_logs, "arrival_date", "file_path")
        .groupBy("arrival_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_if(F.col("bad_rows") > 0).alias("bad_files"),
        )
    )


def lateness_matrix(
    logs: DataFrame, max_lateness_days: int = MAX_LATENESS_DAYS
) -> DataFrame:
    """Count rows and devices by event date and arrival date, with each event date's cumulative share received."""
    lag = F.datediff("arrival_date", "event_date")
    status = (
        F.when(lag < 0, "future")
        .when(lag <= 1, "on_time")
        .when(lag <= max_lateness_days, "late")
        .otherwise("too_late")
    )
    event_date_window = Window.partitionBy("event_date")
    cumulative_rows = F.sum("n_rows").over(event_date_window.orderBy("arrival_date"))
    return (
        logs.groupBy(utc_date().alias("event_date"), "arrival_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("device_id").alias("n_devices"),
        )
        .select(
            "event_date",
            "arrival_date",
            lag.alias("lag_days"),
            status.alias("status"),
            "n_rows",
            "n_devices",
            (cumulative_rows / F.sum("n_rows").over(event_date_window)).alias(
                "complete_share"
            ),
        )
    )


def volume_alerts(logs: DataFrame, n_days: int = 7, factor: float = 2.0) -> DataFrame:
    """Return arrival dates where a product's data is ``missing``, or its volume too ``low`` or ``high`` by ``factor``.

    The baseline, ``usual_rows``, is the product's median over the preceding ``n_days`` days, so alerts never
    change retroactively. Every day without rows between the product's first delivery and the latest delivery of
    any product is flagged as ``missing``, regardless of the product's volume or the length of the outage.
    """
    day = F.col("arrival_date")
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    volumes_df = materialize(
        logs.groupBy("product", day).agg(F.count("*").alias("n_rows")), "daily-volumes"
    )
    product_window = Window.partitionBy("product").orderBy(day)
    status = (
        F.when(n_rows == 0, "missing")
        .when(n_rows * factor < baseline, "low")
        .when(n_rows > baseline * factor, "high")
    )
    return (
        volumes_df.withColumn("next_date", F.lead(day).over(product_window))
        .withColumn(
            "silent_until",
            F.coalesce(
                F.date_sub("next_date", 1), volumes_df.select(F.max(day)).scalar()
            ),
        )
        .select(
            "product",
            n_rows,
            F.posexplode(days_between(day, F.col("silent_until"))).alias(
                "age", "arrival_date"
            ),
        )
        .withColumn("n_rows", F.when(F.col("age") == 0, n_rows).otherwise(0))
        .withColumn(
            "usual_rows",
            F.percentile(n_rows, 0.5).over(product_window.rowsBetween(-n_days, -1)),
        )
        .select("product", day, n_rows, baseline, status.alias("status"))
        .filter(F.col("status").isNotNull())
    )


def first_deliveries(logs: DataFrame) -> DataFrame:
    """Deduplicate events, returning each event's first arrival date and file, occurrence count and file count."""
    return (
        logs.groupBy(*LOG_COLUMNS, "file_path")
        .agg(
            F.min("arrival_date").alias("arrival_date"), F.count("*").alias("n_copies")
        )
        .groupBy(LOG_COLUMNS)
        .agg(
            F.min(F.struct("arrival_date", "file_path")).alias("first"),
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_files"),
        )
        .select(*LOG_COLUMNS, "first.*", "n_copies", "n_files")
    )


def copied_files(raw_logs: DataFrame) -> DataFrame:
    """Find duplicate files. ``original_path`` is the smallest path among files with the same rows.

    Files are compared by a digest of their rows, so only one row per file is shuffled.
    """
    digests_df = raw_logs.groupBy("file_path").agg(
        content_digest(LOG_COLUMNS).alias("digest")
    )
    files_df = materialize(digests_df, "file-digests")
    originals_df = files_df.groupBy("digest").agg(
        F.min("file_path").alias("original_path")
    )
    return (
        lookup_join(files_df, originals_df, ["digest"])
        .filter(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "digest.n_rows")
    )


def find_hot_keys(logs: DataFrame, stored_logs: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` (device, product) keys by combined raw and stored row count, with their share of all rows."""
    keys_df = logs.select(*SESSION_KEY, F.lit(True).alias("is_raw"))
    keys_df = keys_df.unionByName(
        stored_logs.select(*SESSION_KEY, F.lit(False).alias("is_raw"))
    )
    counts_df = keys_df.groupBy(SESSION_KEY).agg(
        F.count_if("is_raw").alias("raw_rows"),
        F.count_if(~F.col("is_raw")).alias("stored_rows"),
    )
    n_rows = F.col("raw_rows") + F.col("stored_rows")
    sort_cols = [n_rows.desc(), *SESSION_KEY]
    return (
        counts_df.orderBy(*sort_cols)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("position"),
            *counts_df.columns,
            (n_rows / counts_df.select(F.sum(n_rows)).scalar()).alias("share"),
        )
    )
