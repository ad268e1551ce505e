"""Tests that passage matching stays efficient and exact on runs of a repeated word. All texts are synthetic."""

import random
from difflib import SequenceMatcher
from itertools import product
from unittest import mock

import numpy as np
import pytest

from sessionweave import scratch
from sessionweave.llm import seed_contexts
from sessionweave.llm.fuzzy_passages import (
    DEFAULT_PASSAGE_RULES,
    PassageRules,
    align,
    find_passages,
)
from sessionweave.llm.seed_contexts import MIN_EXACT_RUN_WORDS, find_candidate_pairs
from tests.llm.support import DOCUMENT_SCHEMA, generate_text


def test_repeated_words_do_not_produce_quadratic_intermediate_rows(spark, monkeypatch):
    original_write = scratch._write_and_read
    row_counts = []

    def write_and_count(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count)
    rows = [
        (i, f"{generate_text(i, 5)} {'la ' * n_words}")
        for i, n_words in enumerate([30] * 8 + [100, 100])
    ]
    passages = find_passages(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in passages} == {(9, 8)}
    assert {
        pos
        for row in passages
        for pos in range(row.first_word, row.first_word + row.n_words)
    } == set(range(5, 105))
    assert max(row_counts) < 1_000


def test_ambiguous_pairs_from_small_groups_are_scored_in_one_batch():
    screen = DEFAULT_PASSAGE_RULES.screen
    row_ids = np.arange(640)
    contexts = np.zeros(
        (len(row_ids), 2 * screen.side_words + screen.seed_words), np.uint8
    )
    contexts[:, screen.side_words : screen.side_words + 52] = 1
    with mock.patch.object(
        seed_contexts, "_holds_passage", wraps=seed_contexts._holds_passage
    ) as scoring_spy:
        pairs = np.hstack(
            list(
                find_candidate_pairs(
                    contexts, row_ids - row_ids % 2, row_ids, screen, first_only=False
                )
            )
        )
    assert pairs.T.tolist() == [[row_id, row_id - 1] for row_id in row_ids[1::2]]
    assert scoring_spy.call_count == 1


def compute_best_scores(context, other_context, screen):
    """Return the best score of alignments ending in an exact run, keyed by distance from the seed, using the full DP table."""
    cost = screen.min_identity
    overlap = MIN_EXACT_RUN_WORDS - 1
    best_scores = {0: 0}
    scores = [-cost * y for y in range(screen.side_words + 1)]
    for x in range(1, screen.own_words - screen.stride + 1):
        prev_scores = scores
        scores = [-cost * x]
        run = context[x - 1 : x + overlap]
        for y in range(1, len(prev_scores)):
            scores.append(
                max(
                    prev_scores[y - 1]
                    + (0 < run[-1] == other_context[y + overlap - 1]),
                    prev_scores[y],
                    scores[-1],
                )
                - cost
            )
            if all(run) and run == other_context[y - 1 : y + overlap]:
                best_scores[x] = max(best_scores.get(x, -np.inf), scores[y])
    return best_scores


@pytest.mark.parametrize(
    "rules",
    [PassageRules(), PassageRules(30, 0.9, max_hole_words=5), PassageRules(40, 0.837)],
)
def test_banded_alignment_matches_full_dp_table(rules):
    rng = np.random.default_rng(0)
    screen = rules.screen
    contexts = rng.integers(
        1, 9, (screen.side_words + MIN_EXACT_RUN_WORDS - 1, 2, 80), np.uint8
    )
    other_contexts, expected = contexts.copy(), []
    for gap in range(40):
        other_contexts[:, 0, gap] = np.insert(contexts[:, 0, gap], 9, [99] * gap)[
            : len(contexts)
        ]
        contexts[:, 1, 40 + gap] = np.insert(
            other_contexts[:, 1, 40 + gap], 9, [99] * (gap // 2)
        )[: len(contexts)]
        contexts[rng.integers(10, 46) :, 1, gap] = contexts[
            rng.integers(2, 30) :, 0, 40 + gap
        ] = 0
    for pair in range(contexts.shape[2]):
        side_scores = (
            compute_best_scores(
                contexts[:, side, pair].tolist(),
                other_contexts[:, side, pair].tolist(),
                screen,
            )
            for side in (0, 1)
        )
        endpoints = product(*(best_scores.items() for best_scores in side_scores))
        scores = (
            left + right
            for (x, left), (y, right) in endpoints
            if x + screen.seed_words + y >= screen.min_words
        )
        expected.append(
            any(
                score + screen.seed_words * (1 - screen.min_identity) > -1e-6
                for score in scores
            )
        )
    assert 0 < sum(expected) < len(expected)
    assert (
        seed_contexts._holds_passage(contexts, other_contexts, screen).tolist()
        == expected
    )


def test_align_fills_gaps_with_longest_matches_first():
    rng = random.Random(0)

    def generate_words(vocab_size):
        return [
            word
            for _ in range(rng.randint(2, 20))
            for word in [rng.randrange(vocab_size)] * rng.choice([1, 1, 2, 9])
        ]

    for vocab_size in [2, 5, 30] * 100:
        text = generate_words(vocab_size)
        source = generate_words(vocab_size)
        assert (
            align(text, source, [])
            == SequenceMatcher(
                None, text, source, autojunk=False
            ).get_matching_blocks()[:-1]
        )
