"""Deduplicate long exact byte substrings using suffix arrays and longest previous factors.

A single suffix array would be many times larger than the corpus, so the corpus is first split into independent parts:

1. Every *window* of ``min_bytes`` bytes has an *anchor*, its minimizer, which identical windows share. Consecutive
   windows with the same anchor form a *segment*. Segments with a unique anchor have no duplicates and are filtered out.
2. Identical segments are aggregated before the shuffle. A skewed anchor, one with too many distinct segments, is
   replaced by longer anchors, so no task receives more than it can sort, however frequent a passage is.
3. Each task sorts the suffixes of its segments. A suffix's longest previous factor comes from the nearest suffixes on
   either side in sort order that have a smaller position (Crochemore and Ilie, "Computing Longest Previous Factor in
   linear time and applications", 2008). A window duplicates an earlier one if and only if that factor covers it.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.llm import arrays
from sessionweave.llm.frames import (
    DOC_KEY_TYPE,
    doc_key,
    pack,
    filter_duplicate_keys,
    text_or_empty,
    unpack,
)
from sessionweave.llm.runtime import TableWriter, prepare_workers, workspace
from sessionweave.operators.joins import lookup_join
from sessionweave.scratch import materialize

# ``slot`` indexes the windows around an anchor from left to right; a segment stores the slot of its first window.
# ``n_periods`` counts back-to-back occurrences of the segment, as in a long run of the same word.
_SEGMENT_SCHEMA = f"doc {DOC_KEY_TYPE}, anchor bigint, start int, slot int, n_windows int, n_periods int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_BYTES_PER_SORT = 1 << 21


def cut_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    whole_characters: bool = True,
    max_variants: int = 256,
) -> DataFrame:
    """Add the byte ``spans`` of duplicate substrings of at least ``min_bytes``, and the rest of ``text`` as ``kept``.

    Substrings never cross documents, may overlap, and are matched against the original input. With ``keep_first``, the
    first occurrence by ``doc_id`` and offset is not marked as a duplicate. With ``whole_characters``, spans shrink to
    the nearest character boundaries so the output is valid UTF-8. ``max_variants`` limits the number of distinct
    segments sorted per anchor; it does not affect the result.

    All rows are returned. Null text is treated as empty, and a null ``doc_id`` sorts last. Rows with the same id and
    text are duplicates of each other, but neither precedes the other. Existing ``spans`` and ``kept`` columns are
    overwritten.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    prepare_workers(docs.sparkSession)
    texts_df = docs.select(
        doc_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    with workspace(docs.sparkSession) as write_table:
        spans_df = _find_repeated_spans(
            texts_df, min_bytes, keep_first, max_variants, write_table
        )
        doc_spans_df = materialize(
            spans_df.groupBy("doc").agg(
                F.collect_set(F.array("start", "end")).alias("found")
            ),
            "repeats",
        )

    remove_spans_udf = F.arrow_udf(
        lambda *columns: _remove_byte_spans(*columns, whole_characters),
        f"struct<spans: {_SPANS_TYPE}, kept: binary>",
    )
    text = F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    has_duplicates = F.col("found").isNotNull()
    joined_df = lookup_join(pack(docs, doc=doc_key()), doc_spans_df, ["doc"], "left")
    joined_df = joined_df.withColumn(
        "cut", remove_spans_udf(F.when(has_duplicates, text), "found")
    )
    return unpack(
        joined_df,
        spans=F.col("cut.spans"),
        kept=F.when(has_duplicates, F.col("cut.kept")).otherwise(text),
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix that each sorted suffix shares with a suffix at a smaller position.

    ``lcp[i]`` is the common prefix length of suffixes ``i`` and ``i + 1``. Factors shorter than ``min_length`` are
    reported as 0.
    """
    left_lcp = _lcp_with_previous_smaller(positions, lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1], min_length)[::-1]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the minimum ``lcp`` between each suffix and the previous smaller position, using pointer jumping."""
    pointer = np.arange(len(positions)) - 1
    min_lcp = np.concatenate(([0], lcp))
    active_idx = np.flatnonzero(min_lcp >= min_length)
    while len(
        active_idx := active_idx[positions[pointer[active_idx]] > positions[active_idx]]
    ):
        skipped_idx = pointer[active_idx]
        min_lcp[active_idx], pointer[active_idx] = (
            np.minimum(min_lcp[active_idx], min_lcp[skipped_idx]),
            pointer[skipped_idx],
        )
        active_idx = active_idx[min_lcp[active_idx] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _find_repeated_spans(
    texts_df: DataFrame,
    length: int,
    keep_first: bool,
    max_variants: int,
    write_table: TableWriter,
) -> DataFrame:
    """Return the ``doc``, ``start`` and ``end`` of each span to remove. Spans may overlap."""
    segments_df = write_table(
        texts_df.mapInArrow(partial(_find_segments, length=length), _SEGMENT_SCHEMA),
        "segments",
    )
    locations = F.collect_set(F.struct(*segments_df.columns[1:])).alias("places")
    candidates_df = write_table(
        filter_duplicate_keys(segments_df, "anchor", F.col("n_periods"))
        .groupBy("doc")
        .agg(locations),
        "wanted-segments",
    )
    read_segments = partial(_read_segments, length=length)
    segment_texts_df = lookup_join(texts_df, candidates_df, ["doc"]).mapInArrow(
        read_segments, f"{_SEGMENT_SCHEMA}, text binary"
    )
    hashed_segments_df = write_table(_with_digest(segment_texts_df), "shared-segments")
    balanced_df = _split_skewed_anchors(
        hashed_segments_df, length, max_variants, write_table
    )

    variants_df = balanced_df.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc.id", "doc.hash", "start")).alias("first"),
        F.sum("n_periods").alias("n_copies"),
        F.first("text").alias("text"),
    )
    flag_duplicates = partial(
        _flag_duplicate_windows, length=length, keep_first=keep_first
    )
    schema = f"digest binary, first struct<id: bigint, hash: bigint, start: int>, n_copies bigint, copied {_SPANS_TYPE}"
    partitioned_df = variants_df.repartition("anchor").sortWithinPartitions("anchor")
    flagged_df = write_table(
        partitioned_df.mapInArrow(flag_duplicates, schema), "verdicts"
    )

    start = F.col("start")
    n_windows = F.col("n_windows")
    is_duplicate = (
        F.struct("doc.id", "doc.hash", "start") > F.col("first")
        if keep_first
        else F.col("n_copies") > 1
    )
    all_windows = F.array(F.struct(F.lit(0).alias("start"), n_windows.alias("end")))
    duplicates_df = (
        lookup_join(balanced_df.drop("text"), flagged_df, ["digest"])
        .select(
            "doc",
            "start",
            F.explode(
                F.when(is_duplicate, all_windows).otherwise(F.col("copied"))
            ).alias("run"),
        )
        .select("doc", start + F.col("run.start"), start + F.col("run.end"))
    )
    periodic_repeats_df = hashed_segments_df.filter(F.col("n_periods") > 1).select(
        "doc", start + n_windows, start + n_windows * F.col("n_periods")
    )
    return (
        duplicates_df.union(periodic_repeats_df)
        .toDF("doc", "start", "end")
        .withColumn("end", F.col("end") + (length - 1))
    )


def _with_digest(segments_df: DataFrame) -> DataFrame:
    return segments_df.withColumn(
        "digest", F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    )


def _split_skewed_anchors(
    segments_df: DataFrame, length: int, max_variants: int, write_table: TableWriter
) -> DataFrame:
    """Split the segments of skewed anchors, if necessary down to single windows that serve as their own anchor."""
    balanced_dfs = []
    for n_slots in (math.isqrt(length), 1):
        variant_counts_df = segments_df.groupBy("anchor").agg(
            F.count_distinct("digest").alias("n_variants")
        )
        skewed_df = write_table(
            variant_counts_df.filter(F.col("n_variants") > max_variants).select(
                "anchor"
            ),
            "crowded-anchors",
        )
        if skewed_df.isEmpty():
            break
        balanced_dfs.append(
            lookup_join(segments_df, skewed_df, ["anchor"], "left_anti")
        )
        split_df = _split_segments(
            lookup_join(segments_df, skewed_df, ["anchor"], "left_semi"),
            n_slots,
            length,
        )
        segments_df = write_table(
            _with_digest(filter_duplicate_keys(split_df, "anchor", F.col("n_periods"))),
            "pieces",
        )
    return reduce(DataFrame.unionByName, balanced_dfs, segments_df)


def _split_segments(segments_df: DataFrame, n_slots: int, length: int) -> DataFrame:
    """Split segments every ``n_slots`` slots, using the bytes shared by all windows in a range as the new anchor."""
    slot, boundary = F.col("slot"), F.col("edge")
    start_slot = F.greatest(slot, boundary)
    end_slot = F.least(slot + F.col("n_windows"), boundary + n_slots)
    common_bytes = F.substring("text", boundary + n_slots - slot, length - n_slots + 1)
    boundaries = F.sequence(
        slot - slot % n_slots, slot + F.col("n_windows") - 1, F.lit(n_slots)
    )
    return segments_df.withColumn("edge", F.explode(boundaries)).select(
        "doc",
        F.xxhash64("anchor", boundary, common_bytes).alias("anchor"),
        (F.col("start") + start_slot - slot).alias("start"),
        start_slot.alias("slot"),
        (end_slot - start_slot).alias("n_windows"),
        "n_periods",
        F.substring(
            "text", start_slot - slot + 1, end_slot - start_slot + (length - 1)
        ).alias("text"),
    )


def _find_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = (length + 1) // 2
    for batch in batches:
        data, offsets = arrays.flatten_to_bytes(batch["text"])
        runs = arrays.minimizer_runs(data, offsets, anchor_bytes, length)
        first_run_idx = np.flatnonzero(~_repeats_previous_run(data, runs, length))
        int_columns = {
            "start": (runs.start - offsets[runs.text])[first_run_idx],
            "slot": (length - anchor_bytes - (runs.minimizer_at - runs.start))[
                first_run_idx
            ],
            "n_windows": runs.n_windows[first_run_idx],
            "n_periods": np.diff(first_run_idx, append=len(runs.start)),
        }
        key_columns = {
            "doc": batch["doc"].take(runs.text[first_run_idx]),
            "anchor": runs.minimizer[first_run_idx],
        }
        yield pa.record_batch(
            key_columns
            | {name: values.astype(np.int32) for name, values in int_columns.items()}
        )


def _repeats_previous_run(
    data: np.ndarray, runs: arrays.MinimizerRuns, length: int
) -> np.ndarray:
    is_repeat = np.zeros(len(runs.start), bool)
    is_repeat[1:] = (
        (np.diff(runs.minimizer) == 0)
        & (np.diff(runs.n_windows) == 0)
        & (np.diff(runs.text) == 0)
    )
    content = data.tobytes()
    is_repeat[is_repeat] = [
        content.startswith(content[start : start + period + length - 1], start - period)
        for start, period in zip(
            runs.start[is_repeat].tolist(),
            runs.n_windows[is_repeat].tolist(),
            strict=True,
        )
    ]
    return is_repeat


def _read_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        row, _ = arrays.expand_counts(batch["places"].value_lengths().to_numpy())
        locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        texts = batch["text"].to_pylist()
        bounds = zip(
            row.tolist(),
            locations["start"].tolist(),
            locations["n_windows"].tolist(),
            strict=True,
        )
        segment_texts = pa.array(
            [texts[i][start : start + n + length - 1] for i, start, n in bounds],
            pa.binary(),
        )
        yield locations.add_column(0, "doc", batch["doc"].take(row)).append_column(
            "text", segment_texts
        )


def _flag_duplicate_windows(
    batches: Iterable[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Add each distinct segment's duplicate window ranges as ``copied``. Small anchor groups share a suffix array."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        anchor_offsets = arrays.run_offsets(batch["anchor"].to_numpy())
        window_offsets = arrays.counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() - (length - 1)
        )[anchor_offsets[:-1]]
        for start, end in pairwise(
            anchor_offsets[
                arrays.run_offsets(window_offsets * length // _BYTES_PER_SORT)
            ]
        ):
            variants = batch[start:end]
            duplicate_runs = _find_duplicate_windows(variants, length, keep_first)
            yield variants.select(["digest", "first", "n_copies"]).append_column(
                "copied", duplicate_runs
            )


def _find_duplicate_windows(
    variants: pa.RecordBatch, length: int, keep_first: bool
) -> pa.Array:
    data, offsets = arrays.flatten_to_bytes(variants["text"])
    variant_idx, window_idx = arrays.expand_counts(np.diff(offsets) - (length - 1))
    order, lcp = _build_suffix_array(data, offsets[variant_idx] + window_idx, length)

    rank_in_corpus = np.argsort(np.lexsort(variants["first"].flatten()[::-1]))
    positions = (rank_in_corpus[variant_idx] * length + window_idx)[order]
    factors = longest_previous_factors(positions, lcp, length)
    if not keep_first:
        factors = np.maximum(factors, longest_previous_factors(-positions, lcp, length))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = factors >= length

    boundaries = arrays.run_offsets(2 * variant_idx + is_duplicate)
    starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
    ends = boundaries[1:][is_duplicate[boundaries[:-1]]]
    runs = pa.StructArray.from_arrays(
        [window_idx[starts], window_idx[ends - 1] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(variant_idx[starts], np.arange(len(offsets))), runs
    ).cast(_ARROW_SPANS_TYPE)


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return the sort order and LCP array."""
    prefixes = sliding_window_view(data, depth)
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes[starts])]
    )
    order = pc.sort_indices(keys).to_numpy().view(np.int64)
    sorted_prefixes = prefixes[starts[order]]
    is_mismatch = sorted_prefixes[1:] != sorted_prefixes[:-1]
    first_mismatch = is_mismatch.argmax(axis=1)
    return order, np.where(
        is_mismatch[np.arange(len(is_mismatch)), first_mismatch], first_mismatch, depth
    )


def _remove_byte_spans(
    texts: pa.Array, duplicate_spans: pa.Array, whole_characters: bool
) -> pa.Array:
    results = []
    for text, raw_spans in zip(
        texts.fill_null(b"").to_pylist(), duplicate_spans.to_pylist(), strict=True
    ):
        spans = arrays.merge_spans(raw_spans or [])
        if whole_characters:
            aligned_spans = (
                (
                    _find_utf8_boundary(text, start, 1),
                    _find_utf8_boundary(text, end, -1),
                )
                for start, end in spans
            )
            spans = [(start, end) for start, end in aligned_spans if start < end]
        results.append((spans, arrays.remove_spans(text, spans)))
    return pa.array(
        results, pa.struct([("spans", _ARROW_SPANS_TYPE), ("kept", pa.binary())])
    )


def _find_utf8_boundary(text: bytes, offset: int, step: int) -> int:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += step
    return offset
