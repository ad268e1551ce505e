"""Test that the search for densely edited copies prunes candidates that cannot match. All texts are synthetic."""

from unittest import mock

import numpy as np
import pytest

from sessionweave.llm import seed_contexts
from sessionweave.llm.fuzzy_passages import (
    DEFAULT_PASSAGE_RULES,
    PassageRules,
    find_passages,
)
from sessionweave.llm.seed_contexts import find_candidate_pairs
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support.work import measured


def test_unique_ngrams_are_not_shuffled_as_rows(spark):
    docs_df = spark.createDataFrame(
        [(i, generate_text(i, 2_000)) for i in range(20)], DOCUMENT_SCHEMA
    )
    with measured(spark) as metrics:
        assert find_passages(docs_df).isEmpty()
    assert 0 < metrics.shuffled_rows < 20_000


def test_shared_suffix_needs_min_length_to_yield_candidate_pairs():
    screen = DEFAULT_PASSAGE_RULES.screen
    row_indices = np.arange(10)

    def count_pairs(n_words):
        end = screen.side_words + screen.seed_words
        contexts = np.repeat(
            100 + row_indices[:, None], end + screen.side_words, axis=1
        ).astype(np.uint8)
        contexts[:, end - n_words : end], contexts[:, end:] = np.arange(n_words) + 1, 0
        return sum(
            len(match_indices)
            for match_indices, _ in find_candidate_pairs(
                contexts, row_indices * 0, row_indices, screen, first_only=False
            )
        )

    assert [count_pairs(n_words) for n_words in (12, 49, 50)] == [0, 0, 45]


def test_repeated_word_runs_are_scored_only_with_enough_source_overlap():
    screen = DEFAULT_PASSAGE_RULES.screen
    row_indices = np.arange(3)
    contexts = np.repeat(
        100 + row_indices[:, None], 2 * screen.side_words + screen.seed_words, axis=1
    ).astype(np.uint8)
    for row, n_words in enumerate((10, 52, 52)):
        contexts[row, screen.side_words : screen.side_words + n_words] = 1
    with mock.patch.object(
        seed_contexts, "_holds_passage", wraps=seed_contexts._holds_passage
    ) as scoring_spy:
        ((match_indices, source_indices),) = find_candidate_pairs(
            contexts, row_indices * 0, row_indices, screen, first_only=False
        )
    assert (match_indices.tolist(), source_indices.tolist()) == ([2], [1])
    assert sum(call.args[0].shape[2] for call in scoring_spy.call_args_list) == 1


@pytest.mark.parametrize(
    "rules", [PassageRules(), PassageRules(30, 0.9, max_hole_words=5), PassageRules(60)]
)
def test_word_overlap_filter_has_no_false_negatives(rules):
    rng = np.random.default_rng(0)
    screen = rules.screen
    shape = (screen.side_words + seed_contexts.MIN_EXACT_RUN_WORDS - 1, 2, 40)
    is_changed = rng.random(shape) < np.linspace(0, 0.5, shape[2])
    context_sides = np.where(
        is_changed, rng.integers(0, 9, shape), rng.integers(1, 5, (*shape[:2], 1))
    ).astype(np.uint8)
    row_indices, source_indices = np.tril_indices(shape[2], -1)
    has_passage = seed_contexts._holds_passage(
        context_sides.take(row_indices, axis=2),
        context_sides.take(source_indices, axis=2),
        screen,
    )
    assert 0 < has_passage.sum() < len(has_passage)
    assert seed_contexts._has_min_word_overlap(
        context_sides, row_indices, source_indices, screen
    )[has_passage].all()
