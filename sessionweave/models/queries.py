"""Queries that train and apply the models on a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionweave.models.inactivity_gap import learn_gap
from sessionweave.models.lateness import forecast_volume, score_late_rows
from sessionweave.models.session_end import score_session_ends
from sessionweave.models.usage_clusters import cluster_devices
from sessionweave.sources.snapshot import Snapshot


def learn_inactivity_gap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the inactivity gap that best separates pauses within visits from pauses between visits."""
    return learn_gap(Snapshot(spark, snapshot_dir).complete_logs)


def session_end_model(
    spark: SparkSession, snapshot_dir: str, train_before: date = date(2021, 4, 20)
) -> DataFrame:
    """Predict the probability that each user event on or after ``train_before`` is the last in its session."""
    return score_session_ends(Snapshot(spark, snapshot_dir).complete_logs, train_before)


def late_rows_model(
    spark: SparkSession,
    snapshot_dir: str,
    training_days: tuple[date, date] = (date(2021, 4, 13), date(2021, 4, 14)),
    scoring_days: tuple[date, date] = (date(2021, 4, 15), date(2021, 4, 18)),
) -> DataFrame:
    """Predict the probability of late-arriving rows per device, product and newly delivered event date."""
    return score_late_rows(
        Snapshot(spark, snapshot_dir).complete_logs, training_days, scoring_days
    )


def device_usage_clusters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Assign each device with sessions to one of four usage clusters."""
    return cluster_devices(Snapshot(spark, snapshot_dir).complete_logs)


def late_volume_forecast(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Forecast the final row count, including late arrivals, per product and incomplete event date."""
    return forecast_volume(Snapshot(spark, snapshot_dir).complete_logs)
