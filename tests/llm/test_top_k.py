import math
import random
from operator import mul

import duckdb
import numpy as np

from sessionweave.llm import queries, sql
from sessionweave.llm.top_k import BlockIndex, find_nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in vectors
    }
    for query_id in query_ids:
        candidates = [
            (-sum(map(mul, quantized[query_id], quantized[vec_id])), vec_id)
            for vec_id in quantized
            if vec_id != query_id
        ]
        for rank, (negated_score, neighbour_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, neighbour_id, -negated_score


def test_matches_brute_force_across_shards_and_batches_with_ties_and_invalid_vectors(
    spark,
):
    rng = random.Random(0)
    valid_rows = [
        (i, rng.choices([-1.0, -1 / 1024, 0.0, 0.5], k=rng.choice([0, 2, 3, 3, 3])))
        for i in range(-20, 280)
    ]
    edge_cases = [
        (300, None),
        (310, [None]),
        (320, [math.nan]),
        (330, [math.inf]),
        (340, [1e30]),
        (None, [9.0]),
        valid_rows[5],
    ]
    corpus = spark.createDataFrame(valid_rows + edge_cases, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS shard"
    )
    neighbours = find_nearest_neighbours(
        corpus,
        corpus.filter("vec_id % 10 = 0"),
        5,
        block_size=4,
        shard_rows=64,
        batch_rows=8,
    )
    assert sorted(neighbours.collect()) == list(
        brute_force(valid_rows, range(-20, 280, 10), 5)
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    corpus = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], VECTOR_SCHEMA)
    query_df = corpus.filter("vec_id = 1")
    assert sorted(
        find_nearest_neighbours(corpus, query_df, 5, 1, skip_own_id=False).collect()
    ) == [(1, 1, 1, 1), (1, 2, 2, -1)]
    assert find_nearest_neighbours(query_df, query_df, 5).isEmpty()
    assert find_nearest_neighbours(corpus.limit(0), query_df, 5).isEmpty()


def test_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (50, 32)), 64, axis=0) + rng.integers(
        -5, 5, (3200, 32)
    )
    index = BlockIndex(np.arange(3200), vectors, block_size=16)
    ids, _ = index.search(vectors[7], 5)
    assert (
        ids.tolist() == np.argsort(-(vectors @ vectors[7]), kind="stable")[:5].tolist()
    )
    assert index.n_scored <= 10


def test_report_matches_reference_sql(spark, medium):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(sql.EMBEDDING_NEIGHBOURS).fetchall()
    assert sorted(queries.embedding_neighbours(spark, medium).collect()) == sorted(
        expected
    )
