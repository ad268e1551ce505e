"""Array steps that the corpus operators share inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_PASS = 1 << 15


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text ``i`` are at ``offsets[i]:offsets[i + 1]`` in the other arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with one minimizer. Positions count from the start of the first text."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    minimizer_at: np.ndarray
    minimizer: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several consecutive stretches begins, and where the last ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive stretches of these lengths: its stretch, and its place in that stretch."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last ends."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts end to end, and the offset of each text in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``limit`` bytes of ``text``, whose arrays stay in the processor's cache."""
    for batch in batches:
        starts = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for first, end in pairwise(run_offsets(starts // limit)):
            yield batch[first:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer column, so that the rows of a key lie in one batch."""
    held = []
    for batch in filter(len, batches):
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space and hash each word, eight bytes at a time."""
    data, offsets = flatten_to_bytes(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    goes_on = in_word[:-1] & in_word[1:]
    goes_on[offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~goes_on)
    ends = np.flatnonzero(in_word[:-1] & ~goes_on)

    n_chunks = (ends - starts + 7) >> 3
    word, chunk = expand_counts(n_chunks)
    at = starts[word] + 8 * chunk
    eights = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )
    surplus_bits = (8 * np.maximum(at + 8 - ends[word], 0)).view(np.uint64)
    chunks = mix64(
        (eights[at] << surplus_bits)
        + (chunk.view(np.uint64) * 64 + surplus_bits + 1) * GOLDEN_RATIO_64
    )
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chunks)))
    return TokenizedTexts(
        np.diff(sums[counts_to_offsets(n_chunks)]),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def ngram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive values, built by doubling."""
    multipliers = iter(mix64(np.arange(1, 65, dtype=np.uint64)) | 3)
    hashes, covered = values * next(multipliers), 1
    while covered < k:
        step = min(covered, k - covered)
        longer = hashes[:-step] * next(multipliers)
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    return hashes


def minimizer_runs(
    values: np.ndarray, offsets: np.ndarray, k: int, length: int
) -> MinimizerRuns:
    """Group the windows of ``length`` values that lie inside one text by their minimizer.

    A window's minimizer is its leftmost ``k``-gram of least hash. It depends on nothing but the window's content,
    so equal windows have the same minimizer at the same place.
    """
    n_windows = max(len(values) - length + 1, 0)
    passes = [
        _minimizer_changes(
            values[first : first + _WINDOWS_PER_PASS + length - 1],
            k,
            length - k + 1,
            first,
        )
        for first in range(0, n_windows + 1, _WINDOWS_PER_PASS)
    ]
    start, at, minimizer = map(np.concatenate, zip(*passes, strict=True))
    changes = run_offsets(at)[:-1]
    start = start[changes]
    at = at[changes]
    minimizer = minimizer[changes]

    text = np.searchsorted(offsets, at, "right") - 1
    end = np.minimum(np.append(start, n_windows)[1:], offsets[text + 1] - length + 1)
    start = np.maximum(start, offsets[text])
    inside = start < end
    return MinimizerRuns(
        text[inside],
        start[inside],
        (end - start)[inside],
        at[inside],
        minimizer[inside].view(np.int64),
    )


def _minimizer_changes(
    values: np.ndarray, k: int, n_grams: int, base: int
) -> tuple[np.ndarray, ...]:
    hashes = ngram_hashes(values, k)
    least = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < n_grams:
        step = min(covered, n_grams - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    start = run_offsets(least)[:-1]
    at = (least[start] & _LOW_32_BITS_MASK).view(np.int64)
    return start + base, at + base, hashes[at]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans as maximal spans, in order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside the given spans, which are disjoint and in order."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
    )
