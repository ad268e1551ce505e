"""The session store: enriched rows in Parquet, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.config import SessionRules
from sessionweave.functions.epoch import days_between, saturating_add, utc_date
from sessionweave.operators.bloom import split_by_bloom_filter
from sessionweave.operators.joins import lookup_join
from sessionweave.schema import SESSION_LOG_SCHEMA, SESSION_LOG_COLUMNS
from sessionweave.sources.journal import Change
from sessionweave.sources.tables import DayPartitionedTable, collect_distinct_days


class SessionStore(DayPartitionedTable):
    """Session logs partitioned by the UTC date of their timestamp.

    Appends skip sorting because enrichment already clusters rows by session. Compaction does sort.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SESSION_LOG_SCHEMA, day_of="timestamp")

    def days_around(self, logs: DataFrame, rules: SessionRules) -> DataFrame:
        """Read only the partitions that may contain a duplicate of an input row or an anchor within its session gap."""
        date_ranges_df = logs.select(
            utc_date(saturating_add("timestamp", -rules.gap_ms)).alias("first"),
            utc_date().alias("last"),
        )
        return self.read_days(
            collect_distinct_days(
                date_ranges_df.distinct(),
                F.explode(days_between(F.col("first"), F.col("last"))),
            )
        )

    def history_for(self, logs: DataFrame, rules: SessionRules) -> DataFrame | None:
        """Return the processed rows that can affect the session ids of ``logs``, or None if the store is empty."""
        self.journal.require_settled()
        return (
            self.days_around(logs, rules).filter(F.col("session_id").isNotNull())
            if self.folders()
            else None
        )

    def stage_replacement(self, deletes_df: DataFrame, inserts_df: DataFrame) -> Change:
        """Stage a change that deletes the rows matching ``deletes_df`` on all its columns and inserts ``inserts_df``.

        Matching is null-safe. Only the partitions for dates in ``deletes_df`` are rewritten; others keep their files.
        """
        affected_days = collect_distinct_days(deletes_df, utc_date())
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.read_days(affected_days), deletes_df, deletes_df.columns
        )
        retained_df = unmatched_df.union(
            lookup_join(
                candidates_df,
                deletes_df.distinct(),
                deletes_df.columns,
                "left_anti",
                salted=True,
            )
        )
        return self.retire_days(affected_days) + self.stage(
            retained_df.unionByName(inserts_df.select(SESSION_LOG_COLUMNS))
        )
