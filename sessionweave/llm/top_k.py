"""Exact top-k search by inner product, with block-max pruning.

Vectors are stored in blocks of consecutive ids. A *term* is a (dimension, sign) pair, and each block records the
maximum weight of every term. The inner product of these maxima with a query's weights is an upper bound on every score
in the block. A query visits blocks in descending order of that bound, scores each using the block's forward index, and
stops when the bound falls below its k-th best score (Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval
with Block-Max Pruning", 2024).

The corpus is partitioned into shards and the queries into batches, and each (shard, batch) pair is searched within one
task. Neither side is broadcast. Pruning is effective for sparse vectors and when neighbouring ids have similar
vectors; otherwise every block is scored.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.llm import arrays
from sessionweave.llm.runtime import prepare_workers
from sessionweave.scratch import materialize
from sessionweave.spark import get_shuffle_partitions

# The inner product of two vectors with squared norms below this limit cannot overflow int64.
_MAX_SQUARED_LENGTH = 9.2e18

# Upper bounds are sums of non-negative doubles. Scaling by this factor covers their rounding error.
_ROUNDING_MARGIN = 1 + 1e-9

_CELLS_PER_TASK = 16


class BlockIndex:
    """Per-block term maxima and forward indexes for integer vectors sorted by id. ``n_scored`` counts scored blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        n_blocks = math.ceil(len(ids) / block_size)
        positions = np.arange(n_blocks * block_size).reshape(n_blocks, block_size)
        self._is_filled = positions < len(ids)
        self._ids = ids.take(positions, mode="clip")
        self._forward = vectors.take(positions, axis=0, mode="clip")
        self._maxima = _build_term_weights(
            self._forward.max(axis=1), self._forward.min(axis=1)
        )
        self.n_scored = 0

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors. Blocks are scored in batches that double in size."""
        bounds = self._maxima @ _build_term_weights(query, query) * _ROUNDING_MARGIN
        pending, batch_size = np.argsort(-bounds), k
        ids = scores = np.zeros(0, np.int64)
        kth_score = -math.inf
        while len(
            blocks := pending[:batch_size][bounds[pending[:batch_size]] >= kth_score]
        ):
            batch_ids = self._ids[blocks]
            batch_scores = self._forward[blocks] @ query
            eligible = self._is_filled[blocks] & (batch_scores >= kth_score)
            if skip_id is not None:
                eligible &= batch_ids != skip_id
            ids = np.concatenate((ids, batch_ids[eligible]))
            scores = np.concatenate((scores, batch_scores[eligible]))
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            kth_score = scores[-1] if len(top_indices) == k else kth_score
            self.n_scored += len(blocks)
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
        return ids, scores


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    skip_own_id: bool = True,
    block_size: int = 16,
    shard_rows: int = 4096,
    batch_rows: int = 1024,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantized to ``floor(scale * x)``,
    and the score is the integer inner product. Ties go to the smaller ``vec_id``. With ``skip_own_id``, the vector
    with the query's own id is excluded. ``block_size``, ``shard_rows`` and ``batch_rows`` only affect performance.

    A row is dropped if its id, vector or any component is null or non-finite, or if the vector's norm is large enough
    that scores could overflow. Vectors with fewer dimensions are zero-padded. Duplicate ids keep the lexicographically
    greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = corpus.sparkSession
    prepare_workers(spark)
    shards, n_shards = _batch_vectors(
        _quantize_embeddings(corpus, scale),
        shard_rows,
        F.floor(F.col("vec_id") / block_size),
    )
    batches, n_batches = _batch_vectors(
        _quantize_embeddings(queries, scale), batch_rows, F.col("vec_id")
    )
    n_cells = n_shards * n_batches
    n_tasks = max(
        min(n_cells, get_shuffle_partitions(spark)), n_cells // _CELLS_PER_TASK
    )

    def replicate(df: DataFrame, replica_col: str, n_replicas: int) -> DataFrame:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(n_tasks, "shard", "batch")

    cells = replicate(shards.toDF("shard", "vectors"), "batch", n_batches).join(
        replicate(batches.toDF("batch", "queries"), "shard", n_shards).hint("merge"),
        ["shard", "batch"],
    )
    search = partial(_search_cells, k=k, block_size=block_size, skip_own_id=skip_own_id)
    hits = cells.select("vectors", "queries").mapInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _quantize_embeddings(df: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        df.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )


def _batch_vectors(
    vectors: DataFrame, batch_size: int, partition_key: Column
) -> tuple[DataFrame, int]:
    """Group vectors into numbered batches of about ``batch_size`` rows. Return the batches and the batch count."""
    vectors = materialize(vectors, "vectors")
    n_batches = max(1, math.ceil(vectors.count() / batch_size))
    batch_id = F.pmod(F.xxhash64(partition_key), F.lit(n_batches)).cast("int")
    return (
        vectors.groupBy(batch_id).agg(F.collect_list(F.struct("vec_id", "vector"))),
        n_batches,
    )


def _build_term_weights(max_values: np.ndarray, min_values: np.ndarray) -> np.ndarray:
    """Return the weights of the positive terms followed by those of the negative terms."""
    return np.maximum(np.concatenate((max_values, -min_values), axis=-1), 0).astype(
        np.float64
    )


def _search_cells(
    batches: Iterable[pa.RecordBatch], k: int, block_size: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vectors, queries in zip(batch["vectors"], batch["queries"], strict=True):
            n_dims = max(
                side.values.field("vector").value_lengths().to_numpy().max()
                for side in (vectors, queries)
            )
            index = BlockIndex(*_to_padded_matrix(vectors.values, n_dims), block_size)
            query_ids, query_matrix = _to_padded_matrix(queries.values, n_dims)
            skip_ids = query_ids if skip_own_id else [None] * len(query_ids)
            hits = [
                index.search(query, k, skip_id)
                for query, skip_id in zip(query_matrix, skip_ids, strict=True)
            ]
            ids, scores = zip(*hits, strict=True)
            yield pa.record_batch(
                {
                    "query_id": np.repeat(query_ids, [len(hit_ids) for hit_ids in ids]),
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )


def _to_padded_matrix(
    rows: pa.StructArray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, zero-padded to ``n_dims`` columns."""
    rows = rows.sort(by="vec_id")
    vectors = rows.field("vector")
    matrix = np.zeros((len(rows), n_dims), np.int64)
    matrix[arrays.expand_counts(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return rows.field("vec_id").to_numpy(), matrix
