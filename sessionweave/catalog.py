"""Registry of the live data reports and snapshot queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sessionweave.analytics import concurrency, gaps, journeys, summaries
from sessionweave.audits import deliveries, devices, store
from sessionweave.config import SessionRules
from sessionweave.maintenance import stitching
from sessionweave.models import inactivity_gap, lateness, usage_clusters
from sessionweave.sketches import distributions, sampling

Query = Callable[[SparkSession, str], DataFrame]
Report = Callable[..., DataFrame]

STORE_REPORTS: dict[str, Report] = {
    "days": store.day_statistics,
    "faulty-sessions": store.faulty_sessions,
    "shared-ids": store.ambiguous_ids,
    "fragments": stitching.stitch_fragments,
    "rollup": summaries.daily_rollup,
    "durations": summaries.duration_percentiles,
    "retention": summaries.cohort_retention,
    "gaps": gaps.compare_gaps,
    "outside-events": gaps.place_technical_events,
    "transitions": journeys.count_transitions,
    "funnel": journeys.count_funnel,
    "paths": journeys.top_paths,
    "peaks": concurrency.peak_concurrency,
    "overlap": concurrency.product_overlap,
    "visits": concurrency.device_visits,
    "pauses": distributions.pause_quantiles,
    "sample": sampling.sample_sessions,
    "learn-gap": inactivity_gap.learn_gap,
    "usage-clusters": usage_clusters.cluster_devices,
}
"""Reports that read the session store."""

DELIVERY_REPORTS: dict[str, Report] = {
    "sessions": summaries.summarize_sessions,
    "settling": summaries.settling_curve,
    "lateness": deliveries.lateness_matrix,
    "volume-alerts": deliveries.volume_alerts,
    "volume-forecast": lateness.forecast_volume,
    "redeliveries": deliveries.first_deliveries,
    "resent-files": deliveries.copied_files,
    "heavy-devices": distributions.heavy_devices,
    "clock-faults": devices.wrong_clocks,
    "id-spellings": devices.id_spellings,
}
"""Reports that read the complete rows of raw files because they need each row's arrival date or source file."""

_PACKAGES = (
    "plans",
    "audits",
    "maintenance",
    "analytics",
    "streaming",
    "sketches",
    "models",
)


def run_report(report: Report, df: DataFrame, rules: SessionRules) -> DataFrame:
    """Run a report on ``df``, passing the session rules if it has a ``rules`` parameter."""
    return (
        report(df, rules=rules)
        if "rules" in inspect.signature(report).parameters
        else report(df)
    )


def snapshot_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"sessionweave.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
