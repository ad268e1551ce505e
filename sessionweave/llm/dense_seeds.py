"""Find word n-grams that may duplicate an earlier document, without creating a row per n-gram.

Most n-grams are unique, so they are first shuffled as 31-bit hash *codes*, packed by bucket, and only those with a
duplicate code are expanded into rows. Hash collisions only add false positives.

Each text has the word ``spans`` covered by passages, or null. An n-gram is *open* unless it lies inside those spans.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.llm import arrays
from sessionweave.llm.frames import DOC_KEY_TYPE
from sessionweave.operators.joins import lookup_join
from sessionweave.spark import get_shuffle_partitions

# A task loads one bucket at a time: the n-grams from about this much text, each stored at most twice per document.
_TEXT_BYTES_PER_BUCKET = 8 << 20

# Bucket ids and batch row indices use 16 bits each, so they fit with a code into a single integer sort key.
_MAX_PACKED_VALUES = 1 << 16

_DOC_KEY_COLUMNS = ["id", "tag"]
_PACKED_DTYPES = {"codes": np.uint32, "ids": np.int64, "tags": np.int16}


class _NGrams(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    seed: np.ndarray
    is_open: np.ndarray


def repeated_codes(texts_df: DataFrame, total_bytes: int, n_words: int) -> DataFrame:
    """Return each document's ``codes`` for n-grams that are open in any document after the first that contains them.

    The result may include false positives. ``total_bytes`` is the size of all texts and only affects partitioning.
    """
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_buckets = min(
        max(math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), n_partitions),
        _MAX_PACKED_VALUES,
    )
    pack_ngrams = partial(_pack_ngrams, n_words=n_words, n_buckets=n_buckets)
    return (
        _with_id_and_tag(texts_df)
        .mapInArrow(pack_ngrams, "bucket int, codes binary, ids binary, tags binary")
        .repartitionById(max(n_partitions, n_buckets // 2), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_repeats, "id bigint, tag smallint, code int")
        .repartition(*_DOC_KEY_COLUMNS)
        .groupBy(_DOC_KEY_COLUMNS)
        .agg(F.collect_list("code").alias("codes"))
    )


def find_dense_seeds(
    texts_df: DataFrame, repeated_codes_df: DataFrame, n_words: int
) -> DataFrame:
    """Return ``doc``, ``at``, ``seed`` and ``is_open`` for every occurrence of the n-grams from ``repeated_codes``.

    ``before`` is the hash of the preceding word, or null at the start of a text or of a run of open n-grams.
    """
    schema = f"doc {DOC_KEY_TYPE}, at int, seed bigint, before int, is_open boolean"
    return lookup_join(
        _with_id_and_tag(texts_df), repeated_codes_df, _DOC_KEY_COLUMNS
    ).mapInArrow(partial(_read_seeds, n_words=n_words), schema)


def _with_id_and_tag(texts_df: DataFrame) -> DataFrame:
    """Add the document ``id`` and a 16-bit hash ``tag`` that distinguishes most texts with the same id."""
    return texts_df.withColumns(
        {"id": F.col("doc.id"), "tag": F.shiftright("doc.hash", 48).cast("smallint")}
    )


def _extract_ngrams(
    batch: pa.RecordBatch, words: arrays.TokenizedTexts, n_words: int
) -> _NGrams:
    is_open = np.ones(len(words.hashes), bool)
    for offset, spans in zip(
        words.offsets[:-1], batch["spans"].to_pylist(), strict=True
    ):
        for span_start, span_end in arrays.merge_spans(spans or []):
            is_open[offset + span_start : offset + span_end - n_words + 1] = False
    row, position = arrays.expand_counts(
        np.maximum(np.diff(words.offsets) - n_words + 1, 0)
    )
    start = words.offsets[row] + position
    return _NGrams(
        row, start, arrays.ngram_hashes(words.hashes, n_words)[start], is_open[start]
    )


def _seed_to_code(seeds: np.ndarray) -> np.ndarray:
    return seeds >> 33


def _pack_ngrams(
    batches: Iterable[pa.RecordBatch], n_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack n-grams into one row per batch and bucket. The lowest bit of a packed code is the ``is_open`` flag."""
    for batch in (
        full_batch[i : i + _MAX_PACKED_VALUES]
        for full_batch in batches
        for i in range(0, len(full_batch), _MAX_PACKED_VALUES)
    ):
        keys, row_offset = [], 0
        for chunk in arrays.split_batches([batch]):
            row, _, seed, is_open = _extract_ngrams(
                chunk, arrays.split_words(pc.utf8_lower(chunk["text"])), n_words
            )
            bucket = (seed & 0xFFFFFFFF) * n_buckets >> 32
            keys.append(
                bucket << 48
                | (_seed_to_code(seed) << 1 | is_open) << 16
                | (row + row_offset).view(np.uint64)
            )
            row_offset += len(chunk)
        keys = np.sort(np.concatenate(keys))
        keys = keys[arrays.run_offsets(keys)[:-1]]
        offsets, rows = arrays.run_offsets(keys >> 48), (keys & 0xFFFF).view(np.int64)
        columns = (
            (keys >> 16).astype(np.uint32),
            *(batch[name].to_numpy()[rows] for name in _DOC_KEY_COLUMNS),
        )
        packed = (
            pa.array([values[i:j].tobytes() for i, j in pairwise(offsets)], pa.binary())
            for values in columns
        )
        yield pa.record_batch(
            [(keys[offsets[:-1]] >> 48).astype(np.int32), *packed],
            ["bucket", *_PACKED_DTYPES],
        )


def _find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        for start, end in pairwise(arrays.run_offsets(batch["bucket"].to_numpy())):
            bucket = batch[start:end]
            yield _find_bucket_repeats(
                *(
                    np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
                    for name, dtype in _PACKED_DTYPES.items()
                )
            )


def _find_bucket_repeats(
    codes: np.ndarray, ids: np.ndarray, tags: np.ndarray
) -> pa.RecordBatch:
    """Return all entries for codes that are open in one document and also occur in one with a smaller or equal id."""
    keys = np.sort(
        codes.astype(np.uint64) << 32 | np.arange(len(codes), dtype=np.uint64)
    )
    counts = np.diff(arrays.run_offsets(keys >> 33))
    duplicate_idx = keys[np.repeat(counts > 1, counts)].astype(np.uint32)
    counts = counts[counts > 1]
    group_starts = arrays.counts_to_offsets(counts)[:-1]
    is_first = ids[duplicate_idx] == np.repeat(
        np.minimum.reduceat(ids[duplicate_idx], group_starts), counts
    )
    is_first &= np.repeat(
        np.add.reduceat(is_first, group_starts, dtype=np.int64) == 1, counts
    )
    is_repeat = (codes[duplicate_idx] & 1).astype(bool) & ~is_first
    selected_idx = duplicate_idx[
        np.repeat(np.logical_or.reduceat(is_repeat, group_starts), counts)
    ]
    return pa.record_batch(
        {
            "id": ids[selected_idx],
            "tag": tags[selected_idx],
            "code": (codes[selected_idx] >> 1).astype(np.int32),
        }
    )


def _read_seeds(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(pc.utf8_lower(batch["text"]))
        ngrams = _extract_ngrams(batch, words, n_words)
        is_candidate = pc.is_in(
            pa.array(_seed_to_code(ngrams.seed).astype(np.int32)),
            batch["codes"].flatten(),
        )
        candidate_idx = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
        row, start, seed, is_open = (values[candidate_idx] for values in ngrams)
        position = start - words.offsets[row]
        is_run_start = (position == 0) | (is_open & ~ngrams.is_open[candidate_idx - 1])
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row),
                "at": position.astype(np.int32),
                "seed": seed.view(np.int64),
                "before": pa.array(
                    (words.hashes[start - 1] >> 32).astype(np.int32), mask=is_run_start
                ),
                "is_open": is_open,
            }
        )
