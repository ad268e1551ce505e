import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from sessionweave.llm import queries
from sessionweave.llm.mixing import (
    Mix,
    MixSettings,
    allocate_capped_targets,
    shard_ranges,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    has_clashing_columns,
    with_conflicting_columns,
    split_words,
)

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert allocate_capped_targets(
        [10, 40, 950, 0], [1, 1, 6, 2], Fraction(1000), 3
    ) == [30, 120, 850, 0]
    assert allocate_capped_targets([10, 990], [1, 0], Fraction(1000), 3) == [30, 0]
    with pytest.raises(ValueError, match="weights"):
        allocate_capped_targets([1], [-1], Fraction(1), 3)


@pytest.mark.parametrize("n_shards", [1, 7, 2000])
def test_shards_split_each_quota_exactly_and_evenly(n_shards):
    quotas = np.array([1000, 0, 1, 333])
    allocated = np.zeros(4, int)
    shard_sizes = set()
    for shard in range(n_shards):
        starts, counts = shard_ranges(quotas, n_shards, shard, seed=3)
        assert (starts == allocated).all()
        allocated += counts
        shard_sizes.add(counts.sum())
    assert (allocated == quotas).all()
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_shard_counts_match_global_shuffle_mean_and_variance():
    counts = [
        shard_ranges(np.array([30, 70]), 5, 3, seed)[1][0] for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(20 * 0.3, rel=0.03)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_mix_contains_planned_copies_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "rare", "unweighted", None], [30, 1, 5, 10], k=400)
    rows = [
        (i, "word " * rng.randint(0, 30), source) for i, source in enumerate(sources)
    ]
    rows += [
        (None, "a b", "rare"),
        (500, None, "hot"),
        (501, "", "empty"),
        *[(502, "a b c", "rare")] * 2,
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENT_SCHEMA)
    )
    weights = {"hot": 1, "rare": 2, None: 1.5, "empty": 1}
    settings = MixSettings(block_words=40, min_shards=5)

    usage_rows = Mix(docs_df, weights, settings).usage().collect()
    mixed_rows = Mix(docs_df.repartition(3), weights, settings).documents().collect()
    assert len(usage_rows) == len(rows)
    planned_copies = Counter(
        (row.doc_id, shard) for row in usage_rows for shard in row.shards
    )
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == planned_copies
    assert all(map(has_clashing_columns, mixed_rows))
    assert {(row.source, len(row.shards)) for row in usage_rows if row.size} == {
        ("hot", 0),
        ("hot", 1),
        ("rare", 3),
        ("unweighted", 0),
        (None, 2),
        (None, 3),
    }
    assert all(
        len({row.source for row in mixed_rows if row.shard == shard}) >= 2
        for shard in range(5)
    )


def test_report_totals_are_within_half_a_document_of_each_target(spark, medium):
    docs_by_id = {
        doc.doc_id: doc
        for doc in queries.read_table(spark, medium, "documents").collect()
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, medium).collect():
        assert row.size == len(split_words(docs_by_id[row.doc_id].text))
        assert row.taken in {0, row.size, 2 * row.size, 3 * row.size}
        rows_by_source[docs_by_id.pop(row.doc_id).source].append(row)
    assert not docs_by_id
    weights = queries.cycling_weights(sorted(rows_by_source))
    total_size = sum(rows[0].source_size for rows in rows_by_source.values())
    for source, rows in rows_by_source.items():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert rows[0].target == pytest.approx(
            total_size * weights[source] / sum(weights.values())
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
