"""Reassemble multiline CSV records (quoted values with line breaks) without reading a whole file in one task.

The first and last lines of a multiline record have an odd number of quotes, but so can a malformed line. A line group
(the ``stretch`` column) runs from one such line up to the next. The group and that next line are merged only if they
form a valid record with the header's field count. Other lines stay separate, so a stray quote affects only its line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.csv_text import (
    can_begin_record,
    can_end_record,
    has_unpaired_quote,
    is_log_row,
    raw_fields,
    strip_carriage_return,
)
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.scans import with_running_total
from sessionweave.scratch import materialize, temporary_table

_MAX_RECORD_BYTES = 64 * 1024 * 1024
_LINE_GROUP_KEY = ["file_path", "stretch"]


def join_quoted_lines(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Merge rows of ``file_path``, ``place``, header ``names`` and ``line`` so that each ``line`` is a full record.

    Also return the paths of ambiguous files, where a pair of quotes encloses either a line that is a valid row on
    its own or more text than a task should hold in memory.
    """
    line, group_id = F.col("line"), F.col("stretch")
    flagged_lines = lines.withColumn("n_unpaired", has_unpaired_quote(line).cast("int"))
    running_counts = with_running_total(
        flagged_lines, ["file_path"], F.col("place.split"), "place", "n_unpaired"
    )
    with (
        temporary_table(
            running_counts.withColumnRenamed("running_total", "stretch"), "stretches"
        ) as grouped,
        temporary_table(_assemble_records(grouped), "records") as assembled,
    ):
        ambiguous_files = (
            assembled.filter("is_doubtful").select("file_path").distinct().collect()
        )
        records = assembled.filter(line.isNotNull())
        opening = (group_id, F.lit(1))
        inner = (group_id, F.lit(0))
        closing = (group_id + 1, F.lit(1))
        merged_keys = records.select(
            "file_path", F.stack(F.lit(3), *opening, *inner, *closing)
        ).toDF(*_LINE_GROUP_KEY, "n_unpaired")
        single_lines = lookup_join(
            grouped, merged_keys, merged_keys.columns, "left_anti"
        )
        columns = ["file_path", "names", "line"]
        all_records = materialize(
            single_lines.select(columns).union(records.select(columns)), "records"
        )
    return all_records, [file.file_path for file in ambiguous_files]


def _assemble_records(grouped: DataFrame) -> DataFrame:
    """Concatenate each line group that forms a record into one ``line``, null if it is too large to validate."""
    line, group_id = F.col("line"), F.col("stretch")
    line_groups = grouped.groupBy(*_LINE_GROUP_KEY, "names").agg(
        F.max(F.when(F.col("n_unpaired") == 1, line)).alias("opening"),
        (F.sum(F.octet_length(line) + 1) > _MAX_RECORD_BYTES).alias("is_too_large"),
        F.bool_or(is_log_row(strip_carriage_return(line), F.col("names"))).alias(
            "holds_a_row"
        ),
    )
    closing_lines = line_groups.select(
        "file_path", (group_id - 1).alias("stretch"), F.col("opening").alias("closing")
    )
    candidates = line_groups.filter(can_begin_record(F.col("opening"))).join(
        closing_lines.filter(can_end_record(F.col("closing"))), _LINE_GROUP_KEY
    )
    group_texts = (
        lookup_join(
            grouped,
            candidates.filter(~F.col("is_too_large")).select(_LINE_GROUP_KEY),
            _LINE_GROUP_KEY,
            "left_semi",
        )
        .groupBy(_LINE_GROUP_KEY)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
            ).alias("text")
        )
    )
    is_well_formed = F.size(raw_fields(strip_carriage_return(line))) == F.size("names")
    records = (
        candidates.join(group_texts, _LINE_GROUP_KEY, "left")
        .withColumn("line", F.concat("text", F.lit("\n"), "closing"))
        .filter(F.col("is_too_large") | is_well_formed)
    )
    # If a line could both close one record and open the next, break the tie by quote parity from the start of the file.
    conflicts = records.filter(group_id % 2 == 1).select(
        "file_path", F.explode(F.array(group_id - 1, group_id + 1))
    )
    is_ambiguous = (F.col("is_too_large") | F.col("holds_a_row")).alias("is_doubtful")
    return records.join(
        conflicts.toDF(*_LINE_GROUP_KEY), _LINE_GROUP_KEY, "left_anti"
    ).select(*_LINE_GROUP_KEY, "names", "line", is_ambiguous)
