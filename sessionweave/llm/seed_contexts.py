"""Use the words around two occurrences of a seed to check whether they can extend to a matching passage.

A *context* is the seed plus the same number of words on each side, encoded as one byte per word and zero-padded past
the text boundaries. Byte collisions can only cause false positives. Pairs are first filtered 64 at a time with
bit-parallel operations, since a passage must have an exact run of matching words after every gap. The longest common
subsequence then gives an upper bound on each pair's score, and the remaining pairs are scored by dynamic programming.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np

MIN_EXACT_RUN_WORDS = 3
"""Minimum number of consecutive matching words that can start or end a passage. Shorter runs occur by chance."""

_LANES = 64
_SLOT_BITS = 17
_OUT_OF_BOUNDS_SENTINEL = 2 << _SLOT_BITS
_SLOT_MULTIPLIER = np.uint32(0x9E3779B1)
_LOW_BIT_MASKS = np.array([(1 << n) - 1 for n in range(_LANES + 1)], np.uint64)
_ROWS_PER_PASS = 512
_PAIRS_PER_PASS = 2048
_ROUNDING_MARGIN = 1e-3


class MatchCriteria(NamedTuple):
    """Thresholds for a passage extended from a seed of ``seed_words`` words."""

    seed_words: int
    min_words: int
    min_identity: float
    max_hole_words: int

    @property
    def stride(self) -> int:
        """Maximum distance in words between the ends of consecutive exact runs."""
        return self.max_hole_words + MIN_EXACT_RUN_WORDS

    @property
    def own_words(self) -> int:
        """Number of words checked on each side of the seed. Pairs that may match beyond this window always pass."""
        return self.min_words + 2 * self.max_hole_words

    @property
    def side_words(self) -> int:
        """Number of context words on each side of the seed, allowing for insertions in the source."""
        return self.own_words + round(2 * self.min_words * (1 / self.min_identity - 1))


def find_candidate_pairs(
    contexts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    screen: MatchCriteria,
    first_only: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(rows, sources)`` indices for pairs that may share a passage.

    Each row is compared with the rows in ``starts[row]:ends[row]``. With ``first_only``, only its first match is kept.
    """
    overlap = MIN_EXACT_RUN_WORDS - 1
    sides = np.stack(
        [
            view[:, -screen.side_words - overlap :].T
            for view in (contexts[:, ::-1], contexts)
        ],
        axis=1,
    )
    sides = np.ascontiguousarray(sides)
    is_pending = starts < ends
    for rows, sources, is_candidate in _find_spanning_pairs(
        sides, starts, ends, is_pending, screen, first_only
    ):
        to_verify = np.flatnonzero(~is_candidate)
        to_verify = to_verify[
            _has_min_word_overlap(sides, rows[to_verify], sources[to_verify], screen)
        ]
        for offset in range(0, len(to_verify), _PAIRS_PER_PASS):
            pairs = to_verify[offset : offset + _PAIRS_PER_PASS]
            is_candidate[pairs] = _holds_passage(
                sides.take(rows[pairs], axis=2),
                sides.take(sources[pairs], axis=2),
                screen,
            )
        rows = rows[is_candidate]
        sources = sources[is_candidate]
        if first_only:
            rows, first_indices = np.unique(rows, return_index=True)
            sources, is_pending[rows] = sources[first_indices], False
        if len(rows):
            yield rows, sources


def _find_spanning_pairs(
    sides: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_pending: np.ndarray,
    screen: MatchCriteria,
    first_only: bool,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs whose shared runs span a passage, batched for efficient scoring.

    Each batch holds row indices, source indices and flags for matches that may extend beyond the checked window.
    A row's sources are yielded in order, stopping once the caller clears its ``is_pending`` flag.
    """
    slots = _hash_runs_to_slots(sides)
    lanes_by_slot = np.zeros(_OUT_OF_BOUNDS_SENTINEL + 1, np.uint64)
    hits, n_hits = [], 0
    for source_start in range(0, int(ends.max()), _LANES):
        pending_rows = np.flatnonzero(
            is_pending & (starts < source_start + _LANES) & (ends > source_start)
        )
        if not len(pending_rows):
            continue
        source_slots = (
            slots[source_start : source_start + _LANES]
            .reshape(-1, slots[0].size)
            .astype(np.intp)
        )
        for lane_slots, lane_bit in zip(
            source_slots, _LOW_BIT_MASKS[: len(source_slots)] + 1, strict=True
        ):
            lanes_by_slot[lane_slots] |= lane_bit
        lanes_by_slot[_OUT_OF_BOUNDS_SENTINEL] = 0
        for offset in range(0, len(pending_rows), _ROWS_PER_PASS):
            rows = pending_rows[offset : offset + _ROWS_PER_PASS]
            spanning, open_ended = _find_spanning_lanes(
                lanes_by_slot.take(slots[rows, : screen.own_words].transpose(1, 2, 0)),
                screen,
            )
            if not len(hit_indices := np.flatnonzero(spanning)):
                continue
            rows, open_ended = rows[hit_indices], open_ended[hit_indices]
            low, high = (
                _LOW_BIT_MASKS.take(bound[rows] - source_start, mode="clip")
                for bound in (starts, ends)
            )
            spanning = spanning[hit_indices] & high & ~low
            if first_only:
                accepted = spanning & open_ended
                spanning &= accepted ^ (accepted - 1)
                is_pending[rows[accepted > 0]] = False
            hit_indices, lanes = np.divmod(
                np.flatnonzero(_unpack_bits(spanning)), _LANES
            )
            hits.append(
                (
                    rows[hit_indices],
                    source_start + lanes,
                    _unpack_bits(open_ended)[hit_indices, lanes],
                )
            )
            n_hits += len(hit_indices)
        lanes_by_slot[source_slots] = 0
        if n_hits >= _PAIRS_PER_PASS:
            yield tuple(map(np.concatenate, zip(*hits, strict=True)))
            hits, n_hits = [], 0
    if n_hits:
        yield tuple(map(np.concatenate, zip(*hits, strict=True)))


def _unpack_bits(masks: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, _LANES)
    )


def _hash_runs_to_slots(sides: np.ndarray) -> np.ndarray:
    """Hash each run and its side to a slot. The result is indexed by row, run end (distance from the seed) and side.

    Runs that cross a text boundary map to a sentinel slot, so that two texts do not match just because both ended.
    """
    n_runs = len(sides) - MIN_EXACT_RUN_WORDS + 1
    slots = np.empty((sides.shape[2], n_runs, 2), np.uint32)
    for start in range(0, len(slots), _ROWS_PER_PASS):
        words = sides[:, :, start : start + _ROWS_PER_PASS].astype(np.uint32)
        runs = words[:n_runs]
        for offset in range(1, MIN_EXACT_RUN_WORDS):
            runs = runs << 8 | words[offset : offset + n_runs]
        hashes = ((runs * _SLOT_MULTIPLIER >> 32 - _SLOT_BITS) << 1) + np.arange(
            2, dtype=np.uint32
        )[:, None]
        np.maximum(
            hashes,
            (words[MIN_EXACT_RUN_WORDS - 1 :] == 0)
            * np.uint32(_OUT_OF_BOUNDS_SENTINEL),
            out=hashes,
        )
        slots[start : start + _ROWS_PER_PASS] = hashes.transpose(2, 0, 1)
    return slots


def _find_spanning_lanes(
    shared_runs: np.ndarray, screen: MatchCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of lanes whose shared runs span a passage within the gap limit, and of open-ended lanes.

    A lane is open-ended if its match may extend beyond the checked window.
    """
    width = 1
    while width < screen.stride:
        step = min(width, screen.stride - width)
        shared_runs = shared_runs[:-step] | shared_runs[step:]
        width = width + step
    reachable = np.concatenate(
        (np.full_like(shared_runs[:1], _LOW_BIT_MASKS[-1]), shared_runs)
    )
    for distance in range(1, len(reachable)):
        reachable[distance] &= reachable[distance - 1]
    extensions = reachable[: screen.min_words - screen.seed_words + 1]
    return (
        np.bitwise_or.reduce(extensions[:, 0] & extensions[::-1, 1]),
        reachable[-1, 0] | reachable[-1, 1],
    )


def _has_min_word_overlap(
    sides: np.ndarray, rows: np.ndarray, sources: np.ndarray, screen: MatchCriteria
) -> np.ndarray:
    """Check whether each pair could contain a passage if insertions in the source had no penalty.

    Texts that repeat a word share an exact run at every distance, even if the source has only a few repetitions.
    """
    n_words = screen.own_words - screen.stride + MIN_EXACT_RUN_WORDS - 1
    has_overlap = np.ones(len(rows), bool)
    if n_words <= _LANES:
        for offset in range(0, len(rows), _ROWS_PER_PASS):
            pairs = slice(offset, offset + _ROWS_PER_PASS)
            match_masks = _build_match_masks(
                sides[:n_words], rows[pairs], sides.take(sources[pairs], axis=2)
            )
            has_overlap[pairs] = _meets_identity_threshold(
                _compute_score_upper_bounds(match_masks, screen), screen
            )
    return has_overlap


def _build_match_masks(
    sides: np.ndarray, rows: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """For each word in ``other``, build a bitmask of its positions on the same side of the paired row."""
    rows, pair_to_row = np.unique(rows, return_inverse=True)
    offsets = 256 * np.arange(2 * len(rows)).reshape(2, -1)
    masks = np.zeros(256 * offsets.size, np.uint64)
    np.add.at(
        masks,
        (offsets + sides.take(rows, axis=2)).ravel(),
        np.repeat(_LOW_BIT_MASKS[: len(sides)] + 1, offsets.size),
    )
    masks[offsets] = 0
    return masks[offsets[:, pair_to_row] + other]


def _compute_score_upper_bounds(
    match_masks: np.ndarray, screen: MatchCriteria
) -> np.ndarray:
    """Compute score upper bounds for alignments ending in an exact run, indexed by end distance, side and pair.

    Zero bits in ``lcs_bits`` mark where the longest common subsequence grows (Crochemore et al., "A fast and practical
    bit-vector algorithm for the longest common subsequence problem", 2001).
    """
    overlap = MIN_EXACT_RUN_WORDS - 1
    lcs_bits = np.full(match_masks.shape[1:], _LOW_BIT_MASKS[-1])
    for mask in match_masks[overlap:] >> overlap:
        matched = lcs_bits & mask
        lcs_bits = (lcs_bits + matched) | (lcs_bits - matched)
    exact_runs = match_masks[overlap:].copy()
    for lag in range(1, MIN_EXACT_RUN_WORDS):
        exact_runs &= match_masks[overlap - lag : -lag] << lag
    n_words = screen.own_words - screen.stride
    unpacked = (
        _unpack_bits(bits.ravel())
        for bits in (~lcs_bits, np.bitwise_or.reduce(exact_runs) >> overlap)
    )
    lcs_lengths, is_run_end = (
        bits[:, :n_words].T.astype(np.uint8, order="C") for bits in unpacked
    )
    for distance in range(1, n_words):
        lcs_lengths[distance] += lcs_lengths[distance - 1]
    costs = (screen.min_identity * np.arange(1, n_words + 1) - _ROUNDING_MARGIN).astype(
        np.float32
    )
    bounds = np.full((screen.own_words + 1, lcs_bits.size), -np.inf, np.float32)
    bounds[0], bounds[1 : n_words + 1] = 0, np.where(
        is_run_end, lcs_lengths - costs[:, None], -np.inf
    )
    return bounds.reshape(-1, *lcs_bits.shape)


def _holds_passage(
    own: np.ndarray, other: np.ndarray, screen: MatchCriteria
) -> np.ndarray:
    """Check for an alignment through the seed that meets the length and identity thresholds and ends in exact runs.

    An alignment's score is its number of matching words minus ``min_identity`` per column. The DP table stores the
    *loss* relative to a perfect match as small integers. No passage can recover from a loss above ``max_loss``, so
    only a band of the table is needed. The band is filled by antidiagonals, whose cells are independent of each other
    and are indexed by distance from the seed in ``own``.
    """
    overlap = MIN_EXACT_RUN_WORDS - 1
    n_words = screen.own_words - screen.stride
    ins_cost, sub_cost = (
        Fraction(screen.min_identity).limit_denominator().as_integer_ratio()
    )
    max_loss = (2 * n_words + screen.seed_words) * (sub_cost - ins_cost) + int(
        _ROUNDING_MARGIN * sub_cost
    )
    dtype = np.min_scalar_type(max_loss + 1 + sub_cost)
    shape = own.shape[1:]
    own = own[: n_words + overlap].reshape(-1, own[0].size)
    other_reversed = other.reshape(len(other), -1)[::-1].copy()
    is_padding = own == 0
    loss_cap = np.full((n_words + 1, own.shape[1]), max_loss + 1, dtype)

    # Mismatch masks per antidiagonal, with all bits set where a cell's words differ. The first cells are in the seed.
    mismatches = np.full(
        (2 * MIN_EXACT_RUN_WORDS, *own.shape), np.iinfo(dtype).max, dtype
    )
    min_losses, prev2, prev, losses = (loss_cap.copy() for _ in range(4))
    prev[0] = 0
    for diag in range(
        2 - 2 * overlap,
        n_words + min(screen.side_words, n_words + max_loss // ins_cost) + 1,
    ):
        start = max(
            1 - overlap,
            diag - screen.side_words,
            (diag - max_loss // ins_cost + 1) // 2,
        )
        end = min(n_words, diag + overlap - 1, (diag + max_loss // sub_cost) // 2) + 1
        band = slice(start + overlap - 1, end + overlap - 1)
        other_offset = screen.side_words - diag
        is_mismatch = (
            own[band] != other_reversed[other_offset + start : other_offset + end]
        ) | is_padding[band]
        np.negative(
            is_mismatch.view(np.uint8),
            out=mismatches[diag % len(mismatches), band],
            dtype=dtype,
        )
        if diag < 1:
            continue
        start, end = max(start, 1), min(end, diag)
        run_mismatches = [
            mismatches[
                (diag - 2 * lag) % len(mismatches),
                start + overlap - 1 - lag : end + overlap - 1 - lag,
            ]
            for lag in range(MIN_EXACT_RUN_WORDS)
        ]
        cells = np.add(
            prev2[start - 1 : end - 1],
            run_mismatches[0] & sub_cost,
            out=losses[start:end],
        )
        for candidate in (
            prev[start - 1 : end - 1] + sub_cost,
            prev[start:end] + ins_cost,
            loss_cap[start:end],
        ):
            np.minimum(cells, candidate, out=cells)
        np.minimum(
            min_losses[start:end],
            reduce(np.bitwise_or, run_mismatches, cells),
            out=min_losses[start:end],
        )
        losses[start - 1] = (
            min(diag * ins_cost, max_loss + 1) if start == 1 else max_loss + 1
        )
        if end <= n_words:
            losses[end] = (
                min(diag * sub_cost, max_loss + 1) if end == diag else max_loss + 1
            )
        prev2, prev, losses = prev, losses, prev2

    perfect_scores = np.arange(n_words + 1, dtype=np.float32)[:, None] * (
        sub_cost - ins_cost
    )
    best_scores = np.full((screen.own_words + 1, own.shape[1]), -np.inf, np.float32)
    best_scores[: n_words + 1] = np.where(
        min_losses > max_loss, -np.inf, (perfect_scores - min_losses) / sub_cost
    )
    best_scores[0] = 0
    return _meets_identity_threshold(best_scores.reshape(-1, *shape), screen)


def _meets_identity_threshold(scores: np.ndarray, screen: MatchCriteria) -> np.ndarray:
    """Check whether the seed score plus both sides' best ``scores``, indexed by distance, qualifies as a passage."""
    cost = np.float32(screen.min_identity)
    min_extension = screen.min_words - screen.seed_words
    suffix_max = np.concatenate(
        (scores[:min_extension], scores[min_extension:].max(axis=0, keepdims=True))
    )
    for distance in reversed(range(min_extension)):
        np.maximum(
            suffix_max[distance], suffix_max[distance + 1], out=suffix_max[distance]
        )
    return (suffix_max[:, 0] + suffix_max[::-1, 1]).max(axis=0) + screen.seed_words * (
        1 - cost
    ) >= -_ROUNDING_MARGIN
