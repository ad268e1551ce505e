"""Cluster devices by usage with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import MS_PER_SECOND
from sessionweave.operators.spans import find_sessions
from sessionweave.scratch import materialize

_FEATURE_COLUMNS = ["n_sessions", "mean_user_events", "mean_active_s"]


def cluster_devices(
    logs: DataFrame,
    n_clusters: int = 4,
    seed: int = 0,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the session count, mean user events, mean active time and ``cluster`` of each device with sessions.

    Features are transformed with ``ln(1 + value)`` before clustering, so that a few outlier devices do not
    dominate the centroids.
    """
    device_stats = materialize(
        find_sessions(logs, rules)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_sessions"),
            F.avg("n_user_events").alias("mean_user_events"),
            (F.avg(F.col("last_user_ms") - F.col("start_ms")) / MS_PER_SECOND).alias(
                "mean_active_s"
            ),
        ),
        "device-usage",
    )
    if device_stats.isEmpty():
        return device_stats.withColumn("cluster", F.lit(0))
    dataset = device_stats.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, _FEATURE_COLUMNS)))
    )
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        initSteps=n_clusters,
        maxIter=50,
        tol=1e-3,
        predictionCol="cluster",
    )
    return k_means.fit(dataset).transform(dataset).drop("features")
