"""Single-pass approximate quantiles and heavy hitters with bounded memory per group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.analytics.gaps import compute_user_event_gaps
from sessionweave.config import DEFAULT_RULES, SessionRules


def pause_quantiles(
    logs: DataFrame,
    percents: Sequence[int] = (50, 75, 90, 95, 99),
    rank_error: float = 0.001,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of the gaps between user events per product, with rank error at most ``rank_error``."""
    quantiles = F.percentile_approx(
        "pause_ms", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    quantiles_by_percent = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    return (
        compute_user_event_gaps(logs, rules)
        .groupBy("product")
        .agg(F.count("*").alias("n_pauses"), quantiles.alias("quantiles"))
        .select(
            "product",
            "n_pauses",
            F.explode(quantiles_by_percent).alias("percent", "pause_ms"),
        )
        .select("product", "percent", "n_pauses", "pause_ms")
    )


def heavy_devices(
    logs: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the devices that account for at least ``share`` of each arrival date's rows.

    Devices less than ``tolerance`` below that share may also be reported, and the count error is less than
    ``tolerance`` of the date's rows. Each task keeps a frequent-items sketch per date, avoiding a shuffle by device.
    """
    # A sketch tracking m items has a count error below 3 / m of the rows, which here is half the tolerance.
    max_items_tracked = math.ceil(6 / tolerance)
    min_estimated_share = share - tolerance / 2
    k = math.ceil(1 / (share - tolerance))
    top_devices = F.call_function(
        "approx_top_k", F.col("device_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        logs.groupBy("arrival_date")
        .agg(F.count("*").alias("day_rows"), top_devices.alias("leaders"))
        .select(
            "arrival_date",
            "day_rows",
            F.inline("leaders").alias("device_id", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= min_estimated_share * F.col("day_rows"))
        .select("arrival_date", "device_id", "day_rows", "estimated_rows")
    )
