"""A table with one row per session, updated incrementally as late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.functions.sessions import has_session
from sessionweave.schema import STORED_SESSION_KEY
from sessionweave.sources.merged import MergeOnReadTable

_SCHEMA = (
    "device_id string, product string, session_id string,"
    " first_ms bigint, last_ms bigint, n_rows bigint, new_rows bigint"
)
_MERGE_AGGREGATES = {
    "first_ms": F.min,
    "last_ms": F.max,
    "n_rows": F.sum,
    "new_rows": F.sum,
}


class SessionTable:
    """Time range and row count per session. ``new_rows`` counts the rows added since the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        merge_exprs = [
            aggregate(name).alias(name) for name, aggregate in _MERGE_AGGREGATES.items()
        ]
        self._table = MergeOnReadTable(
            spark, path, StructType.fromDDL(_SCHEMA), STORED_SESSION_KEY, merge_exprs
        )

    def load(self, history: DataFrame) -> None:
        """Run the initial load from stored rows. Subsequent calls are no-ops."""
        self._merge_once(
            _aggregate_sessions(history).withColumn("new_rows", F.lit(0)),
            "initial-load",
        )

    def upsert(self, enriched: DataFrame, delivery: str) -> None:
        """Insert new sessions and update existing ones from enriched rows.

        ``delivery`` is the idempotency key: reapplying the same delivery is a no-op. Writes one row per session in
        the delivery without reading existing rows.
        """
        self._merge_once(
            _aggregate_sessions(enriched).withColumn("new_rows", F.col("n_rows")),
            f"delivery-{delivery}",
        )

    def read(self) -> DataFrame:
        """Return all sessions, each marked ``inserted``, ``updated`` or ``unchanged`` since the initial load."""
        new_rows = F.col("new_rows")
        action = (
            F.when(new_rows == 0, "unchanged")
            .when(new_rows == F.col("n_rows"), "inserted")
            .otherwise("updated")
        )
        return self._table.current().withColumn("action", action)

    def _merge_once(self, sessions: DataFrame, commit_name: str) -> None:
        journal = self._table.journal
        journal.recover()
        if not journal.is_committed(commit_name):
            journal.commit(self._table.stage_merge(sessions), commit_name)


def _aggregate_sessions(session_logs: DataFrame) -> DataFrame:
    return (
        session_logs.filter(has_session())
        .groupBy(STORED_SESSION_KEY)
        .agg(
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            F.count("*").alias("n_rows"),
        )
    )
