"""Column expressions and DataFrame transformations shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a sequence of characters other than ASCII whitespace."""

DOC_KEY_TYPE = "struct<id: bigint, hash: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a key that sorts rows by an integer id column, nulls last, and breaks ties with a content hash."""
    return F.struct(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(*content_columns).alias("hash"),
    )


def doc_key() -> Column:
    """Build the key that identifies and orders documents. Rows with the same ``doc_id`` and ``text`` share a key."""
    return row_key("doc_id", text_or_empty())


def id_from_key(key: Column) -> Column:
    """Extract the original, possibly null, id from a ``row_key``."""
    return F.when(key["id"] != _NULL_ID_SENTINEL, key["id"])


def pack(rows: DataFrame, **derived_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in derived_columns.items())
    )


def unpack(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns and add ``result_columns``, replacing any input column with the same name."""
    names = packed_df.schema["row"].dataType.names
    input_columns = [
        result_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in names
    ]
    return packed_df.select(
        *input_columns, *(column.alias(name) for name, column in result_columns.items())
    )


def filter_duplicate_keys(
    rows: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, counting each row ``weight`` times if given."""
    occurrences = F.count("*") if weight is None else F.sum(weight)
    duplicate_keys_df = (
        rows.groupBy(key)
        .agg(occurrences.alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    return lookup_join(rows, duplicate_keys_df.select(key), [key], "left_semi")
