"""Buffer rows until the watermark (a batch's ``horizon``) passes their event date.

A row's session depends only on earlier rows, so it is final once the row is older than the watermark. Rows are
buffered in daily partitions and read back once, when their date is finalized. Sessions still open at the watermark
are carried over to the next day as one state row each.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.config import SessionRules
from sessionweave.functions.epoch import midnight_ms
from sessionweave.operators.spans import assign_span_sessions, merge_spans, session_end
from sessionweave.schema import LOG_COLUMNS, RAW_LOG_SCHEMA, SESSION_KEY
from sessionweave.sources.journal import Change
from sessionweave.sources.tables import (
    DayPartitionedTable,
    create_empty_df,
    stage_concurrently,
)
from sessionweave.streaming.horizon import Admitted

FinalizeFn = Callable[[DataFrame, date], Change]
"""Callback that takes the rows before a watermark and stages a change to the output and the open session state."""

_OPEN_SESSION_COLUMNS = [
    "device_id string",
    "product string",
    "start_ms bigint",
    "last_user_ms bigint",
    "end_ms bigint",
    "n_user_events bigint",
]


class OpenSessionState(DayPartitionedTable):
    """State table of sessions that later rows can still extend, partitioned by expiry date."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        rules: SessionRules,
        *extra_columns: str,
    ):
        schema = StructType.fromDDL(", ".join([*_OPEN_SESSION_COLUMNS, *extra_columns]))
        super().__init__(spark, f"{state_path}/carried", schema, day_of="end_ms")
        self._rules = rules

    def extended_by(self, buckets_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Merge the stored open sessions with new user event buckets and return the resulting sessions."""
        state_df = self.read().withColumnRenamed("start_ms", "first_user_ms")
        merged_df = merge_spans(
            state_df.unionByName(buckets_df, allowMissingColumns=True),
            self._rules,
            *aggregates,
        )
        return merged_df.withColumn("end_ms", session_end(self._rules))

    def stage_carry(self, sessions_df: DataFrame, watermark: date) -> Change:
        """Stage a change that overwrites the table with the given sessions that are still open at the watermark."""
        return self.retire(self.folders()) + self.stage(
            sessions_df.filter(~is_closed(watermark))
        )


class SessionVersions(DayPartitionedTable):
    """Append-only version history of open sessions, partitioned by expiry date.

    A later version includes all user events of the earlier versions it overlaps, so the maximum count among
    overlapping versions is the correct one. A partition is dropped once the watermark passes its date.
    """

    def __init__(self, spark: SparkSession, state_path: str, rules: SessionRules):
        schema = StructType.fromDDL(", ".join(_OPEN_SESSION_COLUMNS))
        super().__init__(
            spark,
            f"{state_path}/versions",
            schema,
            day_of="end_ms",
            sort_by=SESSION_KEY,
        )
        self._rules = rules

    def changed_by(self, buckets_df: DataFrame) -> DataFrame:
        """Return all open sessions for the keys with new user event buckets, with an ``is_changed`` flag.

        Other keys are filtered out on read by a semi join, which Spark broadcasts if it knows ``buckets_df`` is small.
        """
        versions_df = self.read().join(
            buckets_df.select(SESSION_KEY).distinct(), SESSION_KEY, "left_semi"
        )
        stored_df = (
            assign_span_sessions(
                versions_df.withColumnRenamed("start_ms", "first_user_ms"), self._rules
            )
            .groupBy(*SESSION_KEY, F.col("start_ms").alias("first_user_ms"))
            .agg(
                F.max("last_user_ms").alias("last_user_ms"),
                F.max("n_user_events").alias("n_user_events"),
            )
        )
        spans_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
            buckets_df.withColumn("is_new", F.lit(True))
        )
        sessions_df = merge_spans(
            spans_df, self._rules, F.bool_or("is_new").alias("is_changed")
        )
        return sessions_df.withColumn("end_ms", session_end(self._rules))

    def stage_changes(self, changed_df: DataFrame, watermark: date) -> Change:
        """Stage a change that appends new versions and drops the partitions older than the watermark."""
        eviction_change = self.retire_days(
            day for day in self.days() if day < watermark
        )
        return eviction_change + self.stage(changed_df.filter(~is_closed(watermark)))


class PendingEventBuffer:
    """Buffer for rows whose event date is not yet finalized."""

    def __init__(
        self, state_path: str, session_state: OpenSessionState, finalize: FinalizeFn
    ):
        self._rows = DayPartitionedTable(
            session_state.spark,
            f"{state_path}/waiting",
            RAW_LOG_SCHEMA,
            day_of="timestamp",
        )
        self._carried = session_state
        self._settle = finalize

    def stage_batch(self, batch: Admitted) -> Change:
        """Stage a change that buffers a micro-batch and finalizes everything before its watermark."""
        batch_df = batch.rows.select(LOG_COLUMNS)
        is_final = F.col("timestamp") < midnight_ms(batch.horizon)
        stage_fns = [lambda: self._rows.stage(batch_df.filter(~is_final))]
        if (
            min([batch.first_day, *self._rows.days(), *self._carried.days()])
            < batch.horizon
        ):
            stage_fns.append(
                lambda: self._release(batch_df.filter(is_final), batch.horizon)
            )
        return stage_concurrently(batch_df.sparkSession, *stage_fns)

    def stage_end(self) -> Change:
        """Stage a change that finalizes all buffered rows and open sessions."""
        return self._release(
            create_empty_df(self._rows.spark, RAW_LOG_SCHEMA), date.max
        )

    def _release(self, incoming_df: DataFrame, watermark: date) -> Change:
        final_days = [day for day in self._rows.days() if day < watermark]
        return self._settle(
            self._rows.read_days(final_days).unionByName(incoming_df), watermark
        ) + self._rows.retire_days(final_days)


def is_closed(watermark: date) -> Column:
    """Return whether a session ends before the watermark, so that no later row can extend it."""
    return F.col("end_ms") < midnight_ms(watermark)
