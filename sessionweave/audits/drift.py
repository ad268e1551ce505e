"""Audits for session id drift between incremental daily runs and a run over the full history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionweave.config import DEFAULT_RULES, JobConfig, SessionRules
from sessionweave.functions.epoch import MS_PER_DAY, midnight_ms, utc_date
from sessionweave.operators.enrich import enrich_logs, prune_history, trace_decisions
from sessionweave.operators.joins import lookup_join
from sessionweave.plans.enrichment import stage_enriched
from sessionweave.schema import (
    DELIVERED_LOG_SCHEMA,
    LOG_COLUMNS,
    NO_SESSION,
    SESSION_KEY,
    STORED_SESSION_KEY,
)
from sessionweave.scratch import materialize, scratch_folder
from sessionweave.sources.tables import DayPartitionedTable


def find_lookback_misses(
    delivery: DataFrame, processed: DataFrame, run_date: date, config: JobConfig
) -> DataFrame:
    """Return the delivery rows whose session id would change if the run read the entire store as history.

    The store is scanned once. Only keys with history close to a new row but outside the lookback window are
    sessionized.
    """
    end_ms = midnight_ms(run_date)
    in_lookback = F.col("timestamp").between(
        end_ms - config.lookback_days * MS_PER_DAY, end_ms - 1
    )
    pruned_history = materialize(
        prune_history(delivery, processed, config.rules), "history"
    )
    candidate_keys = pruned_history.filter(~in_lookback).select(SESSION_KEY).distinct()

    def assign_ids(logs: DataFrame, history: DataFrame, output_col: str) -> DataFrame:
        return enrich_logs(logs, history, config.rules).withColumnRenamed(
            "session_id", output_col
        )

    candidates = lookup_join(
        delivery.select(LOG_COLUMNS),
        candidate_keys,
        SESSION_KEY,
        "left_semi",
        salted=True,
    )
    enriched = materialize(
        assign_ids(
            candidates, pruned_history.filter(in_lookback), "lookback_session_id"
        ),
        "lookback-ids",
    )
    return assign_ids(enriched, pruned_history, "full_session_id").filter(
        F.col("lookback_session_id") != F.col("full_session_id")
    )


def compute_lookback_cost_benefit(
    delivery: DataFrame,
    processed: DataFrame,
    run_date: date,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the cost and benefit of reading each stored day as a delivery's history, to size the lookback window.

    The cost is the day's ``stored_rows``. The benefit is the ``continued_rows`` that inherit their session id directly
    from a row of that day, and their ``continued_sessions``. A lookback of n days covers ``age_days`` 1 to n.
    """
    pruned_history = materialize(prune_history(delivery, processed, rules), "history")
    benefits = (
        trace_decisions(delivery.select(LOG_COLUMNS), pruned_history, rules)
        .filter(F.col("anchor_is_history") & (F.col("reason") == "continued"))
        .groupBy(utc_date("anchor_ms").alias("event_date"))
        .agg(
            F.count("*").alias("continued_rows"),
            F.count_distinct(*STORED_SESSION_KEY).alias("continued_sessions"),
        )
    )
    costs = processed.groupBy(utc_date().alias("event_date")).agg(
        F.count("*").alias("stored_rows")
    )
    costs_by_age = costs.select(
        "event_date",
        F.datediff(F.lit(run_date), "event_date").alias("age_days"),
        "stored_rows",
    )
    return costs_by_age.join(benefits, "event_date", "left").fillna(0)


def compare_daily_to_single_run(raw_logs: DataFrame, config: JobConfig) -> DataFrame:
    """Compare session ids from incremental daily runs with those from a single run, per arrival date and product."""
    daily_id = F.col("session_id")
    single_id = F.col("single_id")
    is_mismatch = daily_id != single_id
    return (
        _assign_daily_and_single_run_ids(raw_logs, config)
        .groupBy("arrival_date", "product")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~is_mismatch).alias("same_rows"),
            F.count_if(is_mismatch & (daily_id == NO_SESSION)).alias(
                "daily_outside_rows"
            ),
            F.count_if(is_mismatch & (single_id == NO_SESSION)).alias(
                "single_outside_rows"
            ),
            F.count_if(
                is_mismatch & (daily_id != NO_SESSION) & (single_id != NO_SESSION)
            ).alias("renamed_rows"),
        )
    )


def _assign_daily_and_single_run_ids(
    raw_logs: DataFrame, config: JobConfig
) -> DataFrame:
    """Return every row with its ``single_id`` from a single run and its ``session_id`` from the daily runs.

    ``single_id`` is passed through the daily runs as a column, which avoids a join. Input and output are
    partitioned by day, so each run reads only its delivery and its lookback window. Both are scratch tables written
    without rebalancing: having fewer files would not justify a second shuffle of every row and its ids.
    Late-arriving rows are written to their arrival date partition, so each task writes to few partitions. Any
    later lookback window that covers a row's event date also covers its arrival date.
    """
    spark = raw_logs.sparkSession
    scratch_dir = scratch_folder(spark, "drift")
    delivery_schema = StructType(
        [*DELIVERED_LOG_SCHEMA, StructField("single_id", StringType())]
    )
    output_schema = StructType(
        [*delivery_schema, StructField("session_id", StringType())]
    )
    deliveries = DayPartitionedTable(
        spark, f"{scratch_dir}/deliveries", delivery_schema, day_of="arrival_date"
    )
    output = DayPartitionedTable(
        spark,
        f"{scratch_dir}/output",
        output_schema,
        day_of=F.greatest(utc_date(), "arrival_date"),
    )

    single_run = enrich_logs(
        raw_logs.select(DELIVERED_LOG_SCHEMA.fieldNames()), None, config.rules
    )
    single_run = single_run.withColumnRenamed("session_id", "single_id")
    deliveries.journal.commit(deliveries.stage(single_run, rebalance=False))
    for day in deliveries.days():
        delivery = deliveries.read_days([day])
        history = output.lookback(day, config.lookback_days)
        if history is not None:
            history = history.filter(
                F.datediff(F.lit(day), utc_date()) <= config.lookback_days
            )
        output.journal.commit(
            stage_enriched(delivery, history, output, config.rules, rebalance=False)
        )
    return output.read()
