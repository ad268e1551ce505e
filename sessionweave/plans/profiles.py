"""Enrich one delivery under several config profiles to compare them before changing the daily job."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from sessionweave.config import JobConfig
from sessionweave.functions.digests import content_digest
from sessionweave.plans.enrichment import check_delivery, stage_enriched
from sessionweave.schema import LOG_COLUMNS
from sessionweave.sources.journal import build_change_name
from sessionweave.sources.store import SessionStore
from sessionweave.spark import run_concurrently


def load_profiles(profiles: DataFrame, stores_root: str) -> dict[str, JobConfig]:
    """Build one job config per ``profile`` in a settings table, each with its own store path."""
    configs = {}
    for row in profiles.collect():
        settings = row.asDict()
        profile_name = settings.pop("profile")
        store_path = f"{stores_root}/profile-{quote(profile_name, safe='')}"
        configs[profile_name] = replace(
            JobConfig.from_settings(settings), store_path=store_path
        )
    return configs


def run_profiles(
    raw: DataFrame,
    history_store: SessionStore,
    run_date: date,
    profiles: Mapping[str, JobConfig],
) -> dict[str, SessionStore]:
    """Enrich the delivery under each profile and append it to that profile's store.

    All profiles read history from ``history_store``, which is not modified. Each append is idempotent for the
    same delivery and run date, so an interrupted run can be safely retried.
    """
    spark = raw.sparkSession
    change_name = build_change_name(
        "delivery", run_date, raw.select(content_digest(LOG_COLUMNS)).first()
    )
    check_delivery(raw, any(config.refuse_incomplete for config in profiles.values()))

    def run_profile(config: JobConfig) -> SessionStore:
        store = SessionStore(spark, config.store_path)
        store.journal.recover()
        if not store.journal.is_committed(change_name):
            history = history_store.lookback(run_date, config.lookback_days)
            store.journal.commit(
                stage_enriched(raw.select(LOG_COLUMNS), history, store, config.rules),
                change_name,
            )
        return store

    stores = run_concurrently(
        spark, *(partial(run_profile, config) for config in profiles.values())
    )
    return dict(zip(profiles, stores, strict=True))
