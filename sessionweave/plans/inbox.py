"""Ingest untrusted CSV text into the store and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.digests import content_digest
from sessionweave.plans.enrichment import stage_enriched
from sessionweave.schema import LOG_COLUMNS
from sessionweave.scratch import temporary_table
from sessionweave.sources.csv_lines import (
    get_valid_rows,
    validate_lines,
    rejected_lines,
)
from sessionweave.sources.journal import build_change_name
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import Table, stage_concurrently


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected lines, partitioned by rejection reason."""
    schema = StructType.fromDDL(
        "file_path string, line_no bigint, line string, reason string"
    )
    return Table(
        spark,
        path,
        schema,
        {"rejected_for": F.col("reason")},
        sort_by=["file_path", "line_no"],
    )


def ingest_lines(
    lines: DataFrame,
    store: SessionStore,
    quarantine: Table,
    rules: SessionRules = DEFAULT_RULES,
) -> None:
    """Append valid lines to the store, continuing existing sessions, and invalid lines to the quarantine table.

    Ingestion is idempotent for the same file paths and lines, so an interrupted run can be safely retried.
    """
    store.journal.recover()
    change_name = build_change_name(
        "lines", lines.select(content_digest(["file_path", "line"])).first()
    )
    if store.journal.is_committed(change_name):
        return
    validated_lines = validate_lines(lines).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
    with temporary_table(validated_lines, "judged-lines") as parsed_lines:
        valid_rows = get_valid_rows(parsed_lines).select(LOG_COLUMNS)
        change = stage_concurrently(
            store.spark,
            lambda: stage_enriched(
                valid_rows, store.history_for(valid_rows, rules), store, rules
            ),
            lambda: quarantine.stage(rejected_lines(parsed_lines)),
        )
    store.journal.commit(change, change_name)
