"""Strict parsing of individual CSV lines.

A field either contains no double quotes or is fully quoted, with embedded quotes escaped by doubling.
Whitespace is not trimmed, and backslash is not an escape character.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionweave.functions.reuse import let
from sessionweave.schema import LOG_COLUMNS

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_RECORD_HEAD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_RECORD_TAIL = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\z'
_BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return, if any, left by splitting on line feeds."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).otherwise(
        F.transform(raw_fields(line), _unquote)
    )


def column_names(line: Column) -> Column:
    """Parse a header line into column names, lowercasing ASCII letters."""
    return split_fields(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )


def header_names(line: Column) -> Column:
    """Return the ``column_names`` of a line after stripping any leading byte order mark."""
    return column_names(F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", ""))


def parse_log_values(
    fields: Column, header: Column, empty_is_null: bool = False
) -> dict[str, Column]:
    """Parse ``raw_fields`` into typed log columns by name. All are null if the field count differs from the header's.

    A value is null if its column does not appear exactly once in the header, or if it is empty and unquoted.
    With ``empty_is_null``, quoted empty values are also null.
    """
    values = {}
    for name in LOG_COLUMNS:
        is_resolved = (F.size(fields) == F.size(header)) & (
            F.size(F.array_remove(header, name)) == F.size(header) - 1
        )
        field = F.get(fields, F.array_position(header, name).cast("int") - 1)
        is_missing = field.isin("", '""') if empty_is_null else field == ""
        values[name] = F.when(is_resolved & ~is_missing, _unquote(field))
    return values | {"timestamp": parse_long(values["timestamp"])}


def is_log_row(line: Column, header: Column) -> Column:
    """Check whether a line, parsed on its own, matches the header's field count and has a valid timestamp."""
    return let(
        raw_fields(line),
        lambda fields: parse_log_values(fields, header)["timestamp"].isNotNull(),
    )


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, indicating a malformed or multiline record."""
    return line.contains('"') & (
        (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
    )


def can_begin_record(line: Column) -> Column:
    """Check whether a line consists of zero or more valid fields followed by an unterminated quoted field."""
    return line.contains('"') & line.rlike(_RECORD_HEAD)


def can_end_record(line: Column) -> Column:
    """Check whether a line closes a quoted field and any remaining fields are valid."""
    return line.rlike(_RECORD_TAIL)


def parse_long(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a long. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
