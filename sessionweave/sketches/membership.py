"""A table-backed Bloom filter of the stored events.

The filter for a large store does not fit on a single machine, so it always stays distributed. It is a
blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): all bits for an
event fall in one 64-bit word. Building it therefore takes one aggregation, and probing it one equi-join.
"""

import math
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.functions.epoch import lookup_by_day, utc_date
from sessionweave.operators.copies import collapse_duplicates
from sessionweave.operators.joins import lookup_join
from sessionweave.schema import LOG_COLUMNS
from sessionweave.sources.tables import DayPartitionedTable, collect_distinct_days

# Three events per word, each setting six bits: about 21 bits per event and a 0.15% false positive rate.
_EVENTS_PER_WORD = 3
_BITS_PER_EVENT = 6


class StoredEventFilter:
    """One Bloom filter per event date, each sized for that date's row count."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(
            "event_date date, n_words bigint, word bigint, bits bigint"
        )
        self._table = DayPartitionedTable(
            spark, path, schema, day_of="event_date", sort_by=["word"]
        )

    def refresh(self, stored_logs: DataFrame) -> None:
        """Rebuild the filters for the dates in ``stored_logs``, which must contain all rows for those dates."""
        self._table.journal.recover()
        daily_counts = stored_logs.groupBy(utc_date()).count().collect()
        n_words = {
            event_date: math.ceil(n_rows / _EVENTS_PER_WORD)
            for event_date, n_rows in daily_counts
        }
        filter_words = (
            _locate(stored_logs, n_words)
            .groupBy("event_date", "n_words", "word")
            .agg(F.bit_or(_event_bitmask()).alias("bits"))
        )
        self._table.journal.commit(
            self._table.retire_days(n_words) + self._table.stage(filter_words)
        )

    def screen(self, logs: DataFrame) -> DataFrame:
        """Return the distinct events that may already be stored, with ``n_copies``. There are no false negatives."""
        filters = self._table.read_days(collect_distinct_days(logs, utc_date()))
        n_words = dict(filters.select("event_date", "n_words").distinct().collect())
        probes = _locate(logs.select(LOG_COLUMNS), n_words).dropna(subset="n_words")
        joined_probes = lookup_join(
            probes, filters.drop("n_words"), ["event_date", "word"], salted=True
        )
        missing_bits = _event_bitmask().bitwiseAND(F.bitwise_not("bits"))
        return collapse_duplicates(
            joined_probes.filter(missing_bits.eqNullSafe(0)).select(LOG_COLUMNS)
        )


def _locate(events: DataFrame, n_words: dict[date, int]) -> DataFrame:
    """Add each event's date, that date's filter size in words, and the index of the word the event hashes to."""
    return (
        events.withColumn("event_date", utc_date())
        .withColumn("n_words", lookup_by_day(n_words, F.col("event_date")))
        .withColumn(
            "word", F.pmod(F.xxhash64(F.lit("word"), *LOG_COLUMNS), F.col("n_words"))
        )
    )


def _event_bitmask() -> Column:
    """Build the event's bitmask, taking each bit position from a six-bit slice of a single hash."""
    event_hash = F.xxhash64(F.lit("bits"), *LOG_COLUMNS)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftrightunsigned(event_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_EVENT)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
