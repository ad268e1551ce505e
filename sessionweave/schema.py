"""Columns and schemas of the log tables."""

from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

NO_SESSION = "n/a"
"""Sentinel ``session_id`` for a processed row that belongs to no session. Null means not yet processed."""

SESSION_KEY = ["device_id", "product"]
"""Partition key for sessionization. Sessions are computed independently for each key."""

STORED_SESSION_KEY = [*SESSION_KEY, "session_id"]
"""Composite key of a stored session. IDs are opaque, and an imported ID may be shared by many devices."""

RAW_LOG_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("event", StringType()),
        StructField("product", StringType()),
    ]
)
SESSION_LOG_SCHEMA = StructType(
    [*RAW_LOG_SCHEMA, StructField("session_id", StringType())]
)
DELIVERED_LOG_SCHEMA = StructType(
    [*RAW_LOG_SCHEMA, StructField("arrival_date", DateType())]
)

LOG_COLUMNS = RAW_LOG_SCHEMA.fieldNames()
SESSION_LOG_COLUMNS = SESSION_LOG_SCHEMA.fieldNames()
