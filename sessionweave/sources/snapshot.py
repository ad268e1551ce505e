"""Read a snapshot of the landing area, the session store and related metadata, exported as Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionweave.operators.validation import filter_complete_rows
from sessionweave.schema import DELIVERED_LOG_SCHEMA, SESSION_LOG_SCHEMA
from sessionweave.sources.files import literal_path

DEFAULT_RUN_DATE = date(2021, 4, 14)
"""Default arrival date for queries about a single run."""


class Snapshot:
    """Reader for the ``<folder>/<name>.parquet`` tables, using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @property
    def raw_logs(self) -> DataFrame:
        """The rows of all landed files, with their ``arrival_date`` and ``file_path``."""
        return self._table(
            "raw_logs",
            StructType([*DELIVERED_LOG_SCHEMA, StructField("file_path", StringType())]),
        )

    @property
    def complete_logs(self) -> DataFrame:
        """The raw rows that have all four required fields."""
        return filter_complete_rows(self.raw_logs)

    @property
    def session_logs(self) -> DataFrame:
        """The rows of the session store."""
        return self._table("session_logs", SESSION_LOG_SCHEMA)

    @property
    def processed_logs(self) -> DataFrame:
        """The stored rows with a non-null ``session_id``, including ``n/a``."""
        return self.session_logs.filter(F.col("session_id").isNotNull())

    @property
    def csv_lines(self) -> DataFrame:
        """The unparsed CSV lines of additional deliveries."""
        return self._table("csv_lines", "file_path string, line_no bigint, line string")

    @property
    def storage_listing(self) -> DataFrame:
        """An inventory of the landing area and the store, one row per path."""
        return self._table(
            "storage_listing",
            "path string, is_dir boolean, size_bytes bigint, modified_ms bigint",
        )

    @property
    def run_schedule(self) -> DataFrame:
        """The queued runs of the daily job."""
        return self._table(
            "run_schedule", "run_id bigint, run_date date, started_ms bigint"
        )

    @property
    def job_profiles(self) -> DataFrame:
        """Named configurations of the daily job, where null means the default value."""
        schema = "profile string, gap_minutes int, lookback_days int, user_events array<string>"
        return self._table("job_profiles", schema)

    def delivery(self, arrival_date: date) -> DataFrame:
        """Return the raw rows for one arrival date."""
        return self.raw_logs.filter(F.col("arrival_date") == arrival_date)

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            literal_path(f"{self._folder}/{name}.parquet")
        )
