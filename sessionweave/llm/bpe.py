"""Byte-level BPE encoding and decoding with a given table of token ranks.

A regex pre-tokenizes each text into pieces, which are merged independently. A segment tree over a piece's byte
positions stores the rank of the pair starting at each position, so its root is the leftmost lowest-rank pair. Each
merge makes three ``O(log n)`` leaf updates, so even a multi-megabyte piece takes ``O(n log n)`` time.
Merging is vectorized across the distinct pieces in a batch, with one merge per piece in each step.
"""

import base64
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sessionweave.llm import arrays
from sessionweave.llm.runtime import prepare_workers
from sessionweave.sources.files import FileSystem

# Pre-tokenization pattern for the GPT-2 vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each tree node packs a rank into the high 32 bits and a byte position into the low 32 bits.
_NO_PAIR = np.iinfo(np.int64).max
_POSITION_MASK = 0xFFFFFFFF

_LEAVES_PER_FOREST = 1 << 16


class Vocabulary:
    """BPE tokens ordered by rank, where the rank is also the token id. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (_NO_PAIR, 0)], np.int64
        ).T.copy()
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._tokens = pa.array(tokens, pa.binary())
        self._pattern = regex.compile(pattern)

    @classmethod
    def parse(cls, content: bytes, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Parse a rank file with a Base64 token and its rank on each line. Ranks must be contiguous from 0."""
        entries = sorted(
            (int(rank), token)
            for token, rank in map(bytes.split, filter(None, content.splitlines()))
        )
        if [rank for rank, _ in entries] != list(range(len(entries))):
            raise ValueError("the ranks do not run from 0 without a gap")
        return cls([base64.b64decode(token) for _, token in entries], pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Nulls are treated as empty strings."""
        splits = [
            pa.array(self._pattern.findall(text or ""), pa.string())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(splits, pa.string())
            .combine_chunks()
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(arrays.counts_to_offsets(list(map(len, splits)))),
            ids.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Return null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = arrays.counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary becomes a single token, even if merges would not produce it."""
        data, offsets = arrays.flatten_to_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        matched_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids = np.where(np.repeat(matched_ids < 0, lengths), self._byte_ranks[data], -1)
        ids[starts[matched_ids >= 0]] = matched_ids[matched_ids >= 0]

        heights = np.where(
            matched_ids < 0, np.ceil(np.log2(np.maximum(lengths, 1))), 0
        ).astype(np.int64)
        for height in np.unique(heights[heights > 0]).tolist():
            piece_idx = np.flatnonzero(heights == height)
            n_trees = max(1, _LEAVES_PER_FOREST >> height)
            for batch in np.split(piece_idx, range(n_trees, len(piece_idx), n_trees)):
                is_byte = np.arange(1 << height) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(1 << height))[is_byte]
                padded_ids = np.full(is_byte.shape, -1)
                padded_ids[is_byte] = ids[positions]
                ids[positions] = self._merge(padded_ids)[is_byte]
        is_token = ids >= 0
        return pa.ListArray.from_arrays(
            arrays.counts_to_offsets(is_token)[offsets], ids[is_token].astype(np.int32)
        )

    def _merge(self, padded_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of byte ids. Tokens are stored at their start positions, with -1 elsewhere."""
        n_pieces, width = padded_ids.shape
        # A sentinel column after each piece acts as the missing neighbour of its first and last tokens.
        ids = np.pad(padded_ids, ((0, 0), (0, 1)), constant_values=-1)
        trees = _SegmentTrees(self._leaves(ids[:, :-1], ids[:, 1:], np.arange(width)))
        flat_ids = ids.reshape(-1)
        next_idx = np.arange(len(flat_ids)) + 1
        prev_idx = np.arange(len(flat_ids)) - 1

        active = np.arange(n_pieces)
        while len(active := active[trees.least(active) != _NO_PAIR]):
            best_pairs = trees.least(active)
            base = active * (width + 1)
            left = base + (best_pairs & _POSITION_MASK)
            before, right = prev_idx[left], next_idx[left]
            after = next_idx[right]
            flat_ids[left], flat_ids[right] = best_pairs >> 32, -1
            next_idx[left], prev_idx[after] = after, left

            trees.update(active, right - base, _NO_PAIR)
            trees.update(
                active,
                left - base,
                self._leaves(flat_ids[left], flat_ids[after], left - base),
            )
            has_prev = before >= base
            pos = (before - base)[has_prev]
            trees.update(
                active[has_prev],
                pos,
                self._leaves(flat_ids[before[has_prev]], flat_ids[left[has_prev]], pos),
            )
        return ids[:, :-1]

    def _leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pair_keys = left_ids << 32 | right_ids
        pair_idx = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[pair_idx] == pair_keys,
            self._pair_ranks[pair_idx] << 32 | positions,
            _NO_PAIR,
        )


class _SegmentTrees:
    """A batch of min segment trees, one per row of leaves.

    The number of leaves per row must be a power of two. Node ``i`` is the parent of nodes ``2i`` and ``2i + 1``.
    """

    def __init__(self, leaves: np.ndarray):
        levels = [leaves]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self._nodes = np.concatenate([levels[0], *levels], axis=1).reshape(-1)
        self._width = leaves.shape[1]
        self._shifts = np.arange(len(levels))[:, None]

    def least(self, tree_idx: np.ndarray) -> np.ndarray:
        return self._nodes[tree_idx * (2 * self._width) + 1]

    def update(
        self, tree_idx: np.ndarray, leaf_idx: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf in each given tree and recompute its ancestors as a running minimum with the sibling nodes."""
        path = ((leaf_idx + self._width) >> self._shifts) + tree_idx * (2 * self._width)
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = values, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


class Tokenizer:
    """Column functions for BPE encoding and decoding, with the vocabulary broadcast once to each executor.

    Rows are processed independently, so there is no shuffle, and other columns and duplicate rows have no effect.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        ranks_path: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Tokenizer":
        """Load a rank file from any file system. Defaults to ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``."""
        path = ranks_path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_RANKS_FILE}"
        return cls(spark, Vocabulary.parse(FileSystem(spark).read_bytes(path), pattern))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids without special tokens. Null is treated as empty, and invalid UTF-8 as U+FFFD."""
        vocabulary = self._vocabulary
        encode_udf = F.arrow_udf(
            lambda texts: vocabulary.value.encode(texts), "array<int>"
        )
        # Mark the UDF nondeterministic so Spark does not re-encode the text for each Python UDF that uses the ids.
        return encode_udf.asNondeterministic()(F.make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or has a null or unknown id."""
        vocabulary = self._vocabulary
        return F.arrow_udf(
            lambda id_lists: vocabulary.value.decode(id_lists), "binary"
        )(ids)
