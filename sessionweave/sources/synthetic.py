"""Generate synthetic raw logs of any size for load tests."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.bins import bin_index
from sessionweave.functions.epoch import midnight_ms
from sessionweave.operators.scans import with_running_total

_ROWS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class Workload:
    """Parameters of a synthetic delivery. Devices, products, events and time steps are sampled uniformly."""

    n_rows: int = 1_000_000
    n_devices: int = 100_000
    n_products: int = 50
    events: tuple[str, ...] = ("a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "k")
    max_step_ms: int = 100
    seed: int = 0


def generate_logs(
    spark: SparkSession, start_date: date, workload: Workload
) -> DataFrame:
    """Generate raw logs starting at midnight UTC on ``start_date`` and advancing 1 to ``max_step_ms`` ms per row.

    Every sampled value is derived from a hash of the seed and row number, so the output is independent of
    partitioning and deterministic across task retries.
    """

    def random_int(salt: str, n_choices: int) -> Column:
        return (
            F.pmod(
                F.xxhash64(F.lit(workload.seed), F.lit(salt), "id"), F.lit(n_choices)
            )
            + 1
        )

    steps_df = spark.range(workload.n_rows).withColumn(
        "step", random_int("step", workload.max_step_ms)
    )
    return with_running_total(
        steps_df, [], bin_index("id", _ROWS_PER_BLOCK), "id", "step"
    ).select(
        F.concat(F.lit("device"), random_int("device", workload.n_devices)).alias(
            "device_id"
        ),
        (midnight_ms(start_date) + F.col("running_total") - F.col("step")).alias(
            "timestamp"
        ),
        F.element_at(
            F.lit(list(workload.events)),
            random_int("event", len(workload.events)).cast("int"),
        ).alias("event"),
        F.concat(F.lit("product"), random_int("product", workload.n_products)).alias(
            "product"
        ),
    )
