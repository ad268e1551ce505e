"""Sessionize a stream of late, out-of-order rows, with the same result as a single batch run.

Keyed streaming state would put five days of a hot device's rows in one task. These jobs keep their state in
Parquet tables instead and update it with the batch operators, which split hot keys. State and output are updated
in a single journal commit per micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.sessions import build_session_id, is_user_event
from sessionweave.operators.spans import (
    join_sessions,
    assign_session_ids,
    bucket_user_events,
)
from sessionweave.schema import SESSION_KEY
from sessionweave.scratch import cached, temporary_table
from sessionweave.sources.journal import Change
from sessionweave.sources.merged import MergeOnReadTable
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import DayPartitionedTable, stage_concurrently
from sessionweave.streaming.batches import StreamSettings
from sessionweave.streaming.horizon import Admitted, start_gated
from sessionweave.streaming.settling import (
    OpenSessionState,
    SessionVersions,
    PendingEventBuffer,
    is_closed,
)

_SESSION_SCHEMA = "device_id string, product string, start_ms bigint, session_id string, last_user_ms bigint"


def closed_session_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return a table of sessions and their counts, partitioned by the date of the last user event."""
    schema = StructType.fromDDL(
        f"{_SESSION_SCHEMA}, n_rows bigint, n_user_events bigint"
    )
    return DayPartitionedTable(
        spark, path, schema, day_of="last_user_ms", sort_by=[*SESSION_KEY, "start_ms"]
    )


def latest_session_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return a table of the latest session per device and product, chosen by end time, then user event count."""
    schema = StructType.fromDDL(f"{_SESSION_SCHEMA}, n_user_events bigint")
    latest_version = F.max(
        F.struct("last_user_ms", "n_user_events", "start_ms", "session_id")
    )
    merge_exprs = [
        latest_version[name].alias(name)
        for name in schema.names
        if name not in SESSION_KEY
    ]
    return MergeOnReadTable(spark, path, schema, SESSION_KEY, merge_exprs)


def start_enrichment(
    logs: DataFrame,
    store: SessionStore,
    settings: StreamSettings,
    rules: SessionRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each row to the store exactly once, when late data can no longer change its session id."""
    return start_gated(
        logs,
        _create_enrichment_buffer(store, settings, rules).stage_batch,
        store.journal,
        settings,
    )


def finish_enrichment(
    store: SessionStore, settings: StreamSettings, rules: SessionRules = DEFAULT_RULES
) -> None:
    """Flush the rows still buffered by ``start_enrichment``. Call only after the stream has permanently stopped."""
    store.journal.recover()
    store.journal.commit(_create_enrichment_buffer(store, settings, rules).stage_end())


def start_closed_sessions(
    logs: DataFrame,
    output: DayPartitionedTable,
    settings: StreamSettings,
    rules: SessionRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each session to a ``closed_session_table`` exactly once, when late data can no longer change it."""
    session_state = OpenSessionState(
        output.spark, settings.state_path, rules, "n_technical bigint"
    )
    n_technical = F.sum("n_technical").alias("n_technical")

    def finalize(df: DataFrame, watermark: date) -> Change:
        # Start from each session's technical event count from earlier days and add one per newly finalized event.
        spans_df = session_state.extended_by(bucket_user_events(df, rules), n_technical)
        technical_df = join_sessions(
            df.filter(~is_user_event(rules)), spans_df, rules
        ).withColumn("n_technical", F.lit(1))
        counts_df = (
            spans_df.union(technical_df.select(spans_df.columns))
            .groupBy(spans_df.drop("n_technical").columns)
            .agg(n_technical)
        )
        with cached(
            counts_df.withColumn(
                "n_rows", F.col("n_user_events") + F.zeroifnull("n_technical")
            )
        ) as sessions_df:
            return stage_concurrently(
                output.spark,
                lambda: output.stage(
                    _with_session_id(sessions_df.filter(is_closed(watermark)))
                ),
                lambda: session_state.stage_carry(sessions_df, watermark),
            )

    event_buffer = PendingEventBuffer(settings.state_path, session_state, finalize)
    return start_gated(logs, event_buffer.stage_batch, output.journal, settings)


def start_latest_sessions(
    logs: DataFrame,
    lookup: MergeOnReadTable,
    settings: StreamSettings,
    rules: SessionRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert the latest session per device and product into a ``latest_session_table``.

    A late event can merge the latest session with earlier ones, so the state retains every session that late data
    could still affect. Each batch applies window functions only to its own keys and writes only changed sessions.
    """
    versions = SessionVersions(lookup.spark, settings.state_path, rules)

    def stage_batch(batch: Admitted) -> Change:
        latest_session = F.max(
            F.struct("start_ms", "last_user_ms", "n_user_events", "is_changed")
        ).alias("latest")
        with (
            temporary_table(
                bucket_user_events(batch.rows, rules), "cells"
            ) as buckets_df,
            cached(versions.changed_by(buckets_df)) as sessions_df,
        ):
            changed_df = (
                sessions_df.groupBy(SESSION_KEY)
                .agg(latest_session)
                .select(*SESSION_KEY, "latest.*")
                .filter("is_changed")
            )
            return stage_concurrently(
                lookup.spark,
                lambda: lookup.stage_merge(_with_session_id(changed_df)),
                lambda: versions.stage_changes(
                    sessions_df.filter("is_changed"), batch.horizon
                ),
            )

    return start_gated(logs, stage_batch, lookup.journal, settings)


def _create_enrichment_buffer(
    store: SessionStore, settings: StreamSettings, rules: SessionRules
) -> PendingEventBuffer:
    session_state = OpenSessionState(store.spark, settings.state_path, rules)

    def finalize(df: DataFrame, watermark: date) -> Change:
        with cached(
            session_state.extended_by(bucket_user_events(df, rules))
        ) as sessions_df:
            return stage_concurrently(
                store.spark,
                lambda: store.stage(assign_session_ids(df, sessions_df, rules)),
                lambda: session_state.stage_carry(sessions_df, watermark),
            )

    return PendingEventBuffer(settings.state_path, session_state, finalize)


def _with_session_id(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumn("session_id", build_session_id(F.col("start_ms")))
