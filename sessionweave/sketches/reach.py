"""Daily and weekly active devices per product, estimated with HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import utc_date
from sessionweave.functions.sessions import is_user_event
from sessionweave.sources.tables import DayPartitionedTable

# 2**14 registers: a sketch of about 8 KB with a standard error of 0.8 percent.
_LOG2_REGISTERS = 14
_DAYS_PER_WEEK = 7


class ReachSketches:
    """A table of device sketches per product and event date.

    Sketches merge without double counting, so late-arriving data only appends new sketches, earlier logs are
    never rescanned, and adding the same rows twice does not inflate the estimates.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: SessionRules = DEFAULT_RULES
    ):
        schema = StructType.fromDDL("product string, event_date date, devices binary")
        self._table = DayPartitionedTable(spark, path, schema, day_of="event_date")
        self._rules = rules

    def add(self, logs: DataFrame) -> None:
        """Append sketches of the devices that have a user event in ``logs``."""
        # Hash first so that an empty device ID is counted; the sketch ignores empty strings.
        device_sketch = F.hll_sketch_agg(
            F.xxhash64("device_id"), _LOG2_REGISTERS
        ).alias("devices")
        user_events = logs.filter(is_user_event(self._rules))
        self._table.append(
            user_events.groupBy("product", utc_date().alias("event_date")).agg(
                device_sketch
            )
        )

    def estimate(self) -> DataFrame:
        """Estimate daily and trailing 7-day active devices for each product and date with activity."""
        days_later = F.col("days_later")
        device_sketch = F.col("devices")
        return (
            self._table.read()
            .withColumn("days_later", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
            .groupBy(
                "product", F.date_add("event_date", days_later).alias("event_date")
            )
            .agg(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(days_later == 0, device_sketch))
                ).alias("day_devices"),
                F.hll_sketch_estimate(F.hll_union_agg(device_sketch)).alias(
                    "week_devices"
                ),
            )
            .filter(F.col("day_devices") > 0)
        )
