import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sessionweave.llm import near_duplicates, queries
from sessionweave.llm.frames import DOC_KEY_TYPE
from sessionweave.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
    prob_min_hash,
    probability_jaccard,
    build_shingle_bags,
)
from sessionweave.llm.runtime import prepare_workers, workspace
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def bag(text, width=5):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    )


def similarity(x, y):
    all_shingles = list(x | y)
    x_weights, y_weights = (
        np.array([weights[shingle] for shingle in all_shingles]) for weights in (x, y)
    )
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x.keys() & y.keys())
    return sum(
        count / np.maximum(x_weights / x_weight, y_weights / y_weight).sum()
        for (x_weight, y_weight), count in pair_counts.items()
    )


def brute_force(texts):
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and bags[i].keys() & bags[j].keys()
            and similarity(bags[i], bags[j]) >= 0.8 - 1e-9
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


def test_probability_jaccard_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(50):
        x, y = (Counter(rng.choices(range(12), k=25)) for _ in range(2))
        shared_weights = [
            np.array([weights[key] for key in x.keys() & y.keys()])
            for weights in (x, y)
        ]
        assert probability_jaccard(
            *shared_weights, x.total(), y.total()
        ) == pytest.approx(similarity(x, y))


def test_minhash_collision_rate_matches_weighted_similarity():
    texts = ["a a a a a a b c d", "a b b b c c e", generate_text(1, 300)]
    signatures = prob_min_hash(build_shingle_bags(pa.array(texts), 1), 8000)
    expected = similarity(bag(texts[0], 1), bag(texts[1], 1))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)
    assert (
        prob_min_hash(build_shingle_bags(pa.array(texts[2:]), 1), 8000) == signatures[2]
    ).all()


def test_classes_match_brute_force_with_many_docs_near_threshold(spark):
    rng = random.Random(0)
    base_text = generate_text(0, 150)
    variants = [
        replace_random_words(base_text, rng.randint(1, 5), seed) for seed in range(70)
    ]
    derived_variants = [
        replace_random_words(rng.choice(variants), rng.randint(1, 3), 100 + seed)
        for seed in range(30)
    ]
    edit_chain = [generate_text(1, 150)]
    for seed in range(200, 212):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, seed))
    threshold_texts = [
        " ".join(generate_text(2, 104).split()[:n_words]) for n_words in (104, 84, 67)
    ]
    reweighted_texts = [
        f"{generate_text(3, 80)} {'x ' * n_repeats}" for n_repeats in (6, 7, 200)
    ]
    texts = (
        variants
        + derived_variants
        + edit_chain
        + threshold_texts
        + reweighted_texts
        + [generate_text(seed, 50) for seed in range(10, 40)]
    )
    rng.shuffle(texts)
    classes_df = near_duplicate_classes(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA),
        SimilaritySettings(block_bytes=1 << 17),
    )
    assert sorted(classes_df.collect()) == brute_force(texts)


def test_templated_pages_skip_pairwise_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    template = generate_text(0, 120)
    pages = [f"{template} {generate_text(seed, 40)}" for seed in range(1, 150)]
    texts = pages + [
        replace_random_words(page, 1, seed) for seed, page in enumerate(pages[:5])
    ]
    original_block_cells = near_duplicates._block_cells
    compared_ids = set()

    def record_compared_ids(members_df, settings):
        compared_ids.update(member.doc.id for member in members_df.collect())
        return original_block_cells(members_df, settings)

    monkeypatch.setattr(near_duplicates, "_block_cells", record_compared_ids)
    classes_df = near_duplicate_classes(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA),
        SimilaritySettings(block_bytes=8192),
    )
    assert sorted(classes_df.collect()) == brute_force(texts)
    assert len(compared_ids) < 20


def test_hot_bucket_member_links_to_near_duplicate_in_another_bucket(spark):
    # Synthetic buckets: doc 0 is the pivot of both the hot bucket and the only bucket shared by docs 1 and 30.
    rows = [
        ((i, 0), generate_text(i, 150), 8192, [1, 2] if i < 2 else [1])
        for i in range(30)
    ]
    rows.append(((30, 0), replace_random_words(generate_text(1, 150), 1, 0), 8192, [2]))
    docs_df = spark.createDataFrame(
        rows, f"doc {DOC_KEY_TYPE}, text string, load bigint, buckets array<bigint>"
    )
    prepare_workers(spark)
    with workspace(spark) as materialize:
        roots_df = near_duplicates._find_component_roots(
            docs_df,
            docs_df.select("doc", "text"),
            SimilaritySettings(block_bytes=8192),
            materialize,
        )
        assert [(row.doc.id, row.root.id) for row in roots_df.collect()] == [(30, 1)]


def test_keeps_one_row_per_class_with_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two"),
        (6, "two"),
        (6, "other"),
    ]
    rows += [
        (None, long_text),
        (7, replace_random_words(long_text, 50, 0)),
        (None, "alone"),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated_rows) == Counter(
        rows[i] for i in (0, 3, 5, 7, 9, 10)
    )
    assert all(map(has_clashing_columns, deduplicated_rows))


def test_report_matches_brute_force_on_corpus(spark, small):
    texts = [
        doc.text
        for doc in sorted(queries.read_table(spark, small, "documents").collect())
    ]
    assert sorted(queries.duplicate_classes(spark, small).collect()) == brute_force(
        texts
    )
