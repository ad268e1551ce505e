"""Read and write raw logs as CSV files with a header.

Spark's CSV reader maps columns by position and lets an unbalanced quote consume the following lines, so files are read
as text lines, in splits. One pass on the executors finds each file's header, and a second parses the lines strictly.
Every non-empty, non-header line ends up in a row. Malformed lines become all-null rows, which the jobs report.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionweave.functions.csv_text import (
    can_begin_record,
    column_names,
    parse_log_values,
    parse_long,
    raw_fields,
    strip_carriage_return,
)
from sessionweave.functions.reuse import prevent_inlining
from sessionweave.operators.joins import lookup_join
from sessionweave.schema import LOG_COLUMNS, RAW_LOG_SCHEMA
from sessionweave.scratch import materialize, scratch_folder
from sessionweave.sources.csv_records import join_quoted_lines
from sessionweave.sources.files import FileSystem, parallel_map, is_hidden, literal_path
from sessionweave.sources.tables import create_empty_df
from sessionweave.spark import limit_file_listing_parallelism

logger = logging.getLogger(__name__)

NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
"""Without this option, a file stream skips files that were moved in with an old modification time."""

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ROWS_PER_FILE = 1_000_000
_AMBIGUOUS_QUOTES_MESSAGE = "two quotes enclose lines that may be rows of their own"


class UnreadableFilesError(ValueError):
    """Raised when reading files would drop rows or produce spurious ones. ``faults`` maps each path to its error."""

    def __init__(self, errors: dict[str, str]):
        lines = (f"  {path}: {error}" for path, error in sorted(errors.items()))
        super().__init__("\n".join([f"{len(errors)} files cannot be read", *lines]))
        self.faults = errors


def read_raw_files(
    spark: SparkSession,
    files: Iterable[str],
    strict_lines: bool = False,
    refuse_unreadable: bool = True,
) -> DataFrame:
    """Read the four log columns from CSV files, mapped by each file's own header, plus ``file_path`` as a URI.

    IDs remain strings, so ``007`` differs from ``7``. Unquoted empty fields and timestamps that are not 64-bit integers
    are null. Records with malformed quoting or the wrong field count are all null. Duplicate paths are read once.
    With ``strict_lines``, line 1 is the header, each record is a single line, and no value may be empty.

    A file is unreadable if its header does not name each log column exactly once, or if a quoted value spans lines that
    are valid rows on their own. This raises ``UnreadableFilesError``. If ``refuse_unreadable`` is false, the error is
    logged, unmapped columns are null, and the quoting is trusted. The call eagerly scans the files at least once.
    """
    reader = _TextFileReader(spark, files)
    standard_paths = set(reader.paths)
    paths_by_format = defaultdict(list)
    errors = {}
    for file in _find_nonstandard_files(reader, strict_lines):
        path = unquote(file.file_path)
        names = tuple(file.names or ())
        standard_paths.remove(path)
        if error := _get_header_error(names, strict_lines):
            errors[path] = error
        needs_line_order = error or file.n_header_lines > 1 or file.has_open_quote
        paths_by_format[
            None if needs_line_order else names, file.has_open_quote
        ].append(path)
    if standard_paths:
        paths_by_format[tuple(LOG_COLUMNS), False] = sorted(standard_paths)

    record_dfs = []
    for (names, has_open_quote), paths in paths_by_format.items():
        if errors and refuse_unreadable and not has_open_quote:
            continue
        lines = reader.lines(paths)
        if names:
            records = lines.filter(~_is_header_candidate()).withColumn(
                "names", F.lit(list(names))
            )
        elif has_open_quote:
            records, ambiguous_paths = join_quoted_lines(
                _get_data_lines(lines, strict_lines)
            )
            errors = (
                dict.fromkeys(map(unquote, ambiguous_paths), _AMBIGUOUS_QUOTES_MESSAGE)
                | errors
            )
        else:
            records = _get_data_lines(lines, strict_lines)
        record_dfs.append(records)
    if errors and refuse_unreadable:
        raise UnreadableFilesError(errors)
    if errors:
        logger.warning("%s", UnreadableFilesError(errors))
    if not record_dfs:
        return create_empty_df(
            spark, StructType([*RAW_LOG_SCHEMA, StructField("file_path", StringType())])
        )
    return _parse_and_union(record_dfs, strict_lines)


def stream_raw_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream rows from files matching a glob, with the same schema as ``read_raw_files``.

    Only the standard column order is supported. To avoid misreading data, the stream fails on a file with a different
    header or with a quote that consumes other lines.
    """
    options = {
        # The reader distinguishes an empty field from a quoted empty string only if nullValue matches no field.
        "nullValue": uuid.uuid4().hex,
        # The default is NUL, which would then be stripped from quoted values.
        "charToEscapeQuoteEscaping": '"',
        # Disable column pruning so that a wrong field count is detected whichever columns a query reads.
        "columnNameOfCorruptRecord": "malformed",
        "columnPruning": False,
        "multiLine": True,
        "enforceSchema": False,
    }
    schema = StructType(
        [StructField(name, StringType()) for name in (*LOG_COLUMNS, "malformed")]
    )
    records = (
        spark.readStream.schema(schema)
        .options(**_CSV_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS, **options)
        .csv(pattern)
    )
    malformed = F.col("malformed")
    path = F.col("_metadata.file_path")
    has_embedded_row = F.concat_ws('"', *LOG_COLUMNS).rlike(
        r'\n[^\n",]++,-?[0-9]++,[^\n",]++,[^\n",]++\n'
    )
    is_well_formed = F.when(
        malformed.rlike(r"\S\s*\n\s*+\S") | has_embedded_row,
        F.raise_error(F.concat(path, F.lit(f": {_AMBIGUOUS_QUOTES_MESSAGE}"))),
    ).otherwise(malformed.isNull())
    values = {name: F.when(is_well_formed, F.col(name)) for name in LOG_COLUMNS}
    values["timestamp"] = parse_long(values["timestamp"])
    return records.select(*(value.alias(name) for name, value in values.items()), path)


def csv_writer(
    df: DataFrame, partitions: dict[str, Column], rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer for CSV files with a header and a capped row count, partitioned by ``partitions``.

    Rebalancing stops each task from writing a file to every partition. With few partitions it is not worth the shuffle.
    """
    output_df = df.select(
        *LOG_COLUMNS, *(value.alias(name) for name, value in partitions.items())
    )
    if rebalance:
        output_df = output_df.hint("rebalance", *partitions)
    writer = output_df.write.format("csv").options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    return writer.partitionBy(*partitions)


class _TextFileReader:
    """Reads files as lines. Hidden files, which Spark would skip, are read from a copy with a visible name."""

    def __init__(self, spark: SparkSession, files: Iterable[str]):
        limit_file_listing_parallelism(spark)
        fs = FileSystem(spark)
        self._spark = spark
        self.paths = sorted(set(fs.qualify_all(files)))
        self._copies = {
            path: f"{scratch_folder(spark, 'hidden')}.csv"
            for path in self.paths
            if is_hidden(path)
        }
        parallel_map(lambda pair: fs.copy(*pair), self._copies.items())

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read each ``line`` (keeping any carriage return), its ``file_path``, and its per-file sort key ``place``."""
        uri = F.col("_metadata.file_path")
        if self._copies:
            copy_names = F.lit(
                [copy.rpartition("/")[2] for copy in self._copies.values()]
            )
            original_uris = F.map_from_arrays(
                copy_names, F.lit([quote(path, safe=":/=") for path in self._copies])
            )
            uri = F.coalesce(
                F.try_element_at(original_uris, F.col("_metadata.file_name")), uri
            )
        split = F.col("_metadata.file_block_start")
        read_order = F.monotonically_increasing_id()
        text_df = self._spark.read.text(
            [literal_path(self._copies.get(path, path)) for path in paths], lineSep="\n"
        )
        return text_df.select(
            uri.alias("file_path"),
            F.struct(split.alias("split"), read_order.alias("read_order")).alias(
                "place"
            ),
            F.col("value").alias("line"),
        )


def _is_header_candidate() -> Column:
    return F.col("line").contains("_") & F.col("line").rlike("(?i)device_id")


def _extract_headers(
    lines: DataFrame, strict_lines: bool, *aggregates: Column
) -> DataFrame:
    """Extract ``header_place`` and ``names`` from each file's first line, skipping empty lines unless strict."""
    candidates = lines if strict_lines else lines.filter(~F.col("line").isin("", "\r"))
    first_lines = candidates.groupBy("file_path").agg(
        F.min(F.struct("place", "line")).alias("first"), *aggregates
    )
    header = {
        "header_place": F.col("first.place"),
        "names": column_names(strip_carriage_return(F.col("first.line"))),
    }
    return first_lines.withColumns(header).drop("first")


def _find_nonstandard_files(reader: _TextFileReader, strict_lines: bool) -> list[Row]:
    """Find files with a nonstandard or repeated header, or possible multiline records. Only these are collected."""
    if not reader.paths:
        return []
    opens_quote = F.lit(False) if strict_lines else can_begin_record(F.col("line"))
    # collect_set makes Spark use hash aggregation. Otherwise it would sort all lines to keep the first line's text.
    has_open_quote = F.size(F.collect_set(F.when(opens_quote, True))) > 0
    headers = _extract_headers(
        reader.lines(reader.paths),
        strict_lines,
        F.count_if(_is_header_candidate()).alias("n_header_lines"),
        has_open_quote.alias("has_open_quote"),
    )
    has_standard_header = F.col("names").eqNullSafe(F.lit(LOG_COLUMNS)) & (
        F.col("n_header_lines") == 1
    )
    return headers.filter(~has_standard_header | F.col("has_open_quote")).collect()


def _get_header_error(names: Sequence[str], strict_lines: bool) -> str | None:
    if not strict_lines and any("\r" in name for name in names):
        return "its lines end in bare carriage returns"
    counts = {name: names.count(name) for name in LOG_COLUMNS}
    errors = [
        f"{'repeats' if count else 'lacks'} {name}"
        for name, count in counts.items()
        if count != 1
    ]
    return f"its header {', '.join(errors)}" if errors else None


def _get_data_lines(lines: DataFrame, strict_lines: bool) -> DataFrame:
    """Return the lines after each file's header, with its ``names``. Materializing first keeps ``place`` stable."""
    lines = materialize(lines, "lines")
    lines_with_header = lookup_join(
        lines, _extract_headers(lines, strict_lines), ["file_path"]
    )
    return lines_with_header.filter(F.col("place") > F.col("header_place")).drop(
        "header_place"
    )


def _parse_and_union(dfs: list[DataFrame], strict_lines: bool) -> DataFrame:
    """Parse each DataFrame, then union them. Parsing first keeps a header shared by all its files a literal."""
    line = F.col("line")
    is_empty = line.isin("", "\r")
    fields = prevent_inlining(raw_fields(strip_carriage_return(line)))
    values = parse_log_values(
        F.col("fields"), F.col("names"), empty_is_null=strict_lines
    )
    parsed_dfs = (
        df.filter(~is_empty).withColumn("fields", fields).withColumns(values)
        for df in dfs
    )
    return reduce(
        DataFrame.union,
        (parsed_df.select(*LOG_COLUMNS, "file_path") for parsed_df in parsed_dfs),
    )
