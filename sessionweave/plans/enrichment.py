"""Enrichment pipeline: validate new rows, assign session IDs and append the result to a store."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.operators.enrich import enrich_logs, prune_history
from sessionweave.operators.validation import (
    FieldValidationResult,
    validate_required_fields,
)
from sessionweave.schema import LOG_COLUMNS, SESSION_LOG_SCHEMA
from sessionweave.scratch import (
    is_small_input,
    materialize_parsed_rows,
    temporary_table,
)
from sessionweave.sources.files import parallel_map, literal_path
from sessionweave.sources.journal import Change, build_change_name
from sessionweave.sources.raw_csv import read_raw_files
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import Table
from sessionweave.spark import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRun:
    """A run's staged change and input validation result. The defaults represent a no-op run."""

    change: Change = field(default_factory=Change)
    check: FieldValidationResult = field(default_factory=FieldValidationResult)


class DeliveryRefusedError(ValueError):
    """Raised when a delivery that must be complete contains rows missing a required field."""

    def __init__(self, check: FieldValidationResult):
        super().__init__(check.describe())
        self.check = check


def enrich_files(
    spark: SparkSession,
    raw_files: Sequence[str],
    history_files: Sequence[str],
    output_path: str,
    rules: SessionRules = DEFAULT_RULES,
    refuse_incomplete: bool = False,
    strict_lines: bool = False,
) -> StagedRun:
    """Enrich CSV files against Parquet history files and append the result to the store at ``output_path``.

    The caller selects the files; dates and processed markers are ignored. Input paths are deduplicated. The
    append is idempotent for the same set of unchanged files, so an interrupted run can be safely retried.
    """
    store = SessionStore(spark, output_path)
    store.journal.recover()
    paths = sorted(set(store.fs.qualify_all(raw_files)))
    change_name = build_change_name(
        "files", paths, parallel_map(store.fs.version, paths)
    )
    if store.journal.is_committed(change_name):
        logger.info("These files have already been appended")
        return StagedRun()
    history = None
    if history_files:
        history = spark.read.schema(SESSION_LOG_SCHEMA).parquet(
            *map(literal_path, sorted(set(history_files)))
        )
    staged_run = stage_run(
        read_raw_files(spark, paths, strict_lines),
        history,
        store,
        rules,
        refuse_incomplete,
    )
    store.journal.commit(staged_run.change, change_name)
    return staged_run


def stage_run(
    raw: DataFrame,
    history: DataFrame | None,
    store: SessionStore,
    rules: SessionRules,
    refuse_incomplete: bool = False,
) -> StagedRun:
    """Validate, enrich and stage raw rows. They become visible when the caller commits the change."""
    with materialize_parsed_rows(raw.select(*LOG_COLUMNS, "file_path")) as rows:
        validate = partial(check_delivery, rows, refuse_incomplete)
        stage = partial(stage_enriched, rows.drop("file_path"), history, store, rules)
        if refuse_incomplete:
            return StagedRun(check=validate(), change=stage())
        return StagedRun(*run_concurrently(store.spark, stage, validate))


def stage_enriched(
    rows: DataFrame,
    history: DataFrame | None,
    output: Table,
    rules: SessionRules,
    **options: object
) -> Change:
    """Assign session IDs to ``rows`` and stage an append to ``output``. Large history is pruned first.

    ``options`` are passed through to ``Table.stage``.
    """
    if history is None or is_small_input(history):
        return output.stage(enrich_logs(rows, history, rules), **options)
    with temporary_table(
        prune_history(rows, history, rules), "history"
    ) as pruned_history:
        return output.stage(enrich_logs(rows, pruned_history, rules), **options)


def check_delivery(
    raw: DataFrame, refuse_incomplete: bool = False
) -> FieldValidationResult:
    """Validate required fields. Warn that incomplete rows will be skipped, or raise if ``refuse_incomplete``."""
    result = validate_required_fields(raw)
    if result.bad_rows and refuse_incomplete:
        raise DeliveryRefusedError(result)
    if result.bad_rows:
        logger.warning("Skipping rows: %s", result.describe())
    return result
