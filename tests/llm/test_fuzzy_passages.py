import random
from itertools import pairwise

import pytest

from sessionweave.llm import fuzzy_passages, queries
from sessionweave.llm.fuzzy_passages import (
    PassageRules,
    align,
    collinear_chains,
    find_passages,
    remove_passages,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_first_chain_score_matches_exhaustive_search():
    rng, match_score = random.Random(0), 20
    for _ in range(100):
        matches = sorted({(rng.randrange(40), rng.randrange(40)) for _ in range(30)})
        best_scores = {}
        for x, y in matches:
            candidate_scores = (
                score - (x - i) - (y - j)
                for (i, j), score in best_scores.items()
                if i < x and j < y
            )
            best_scores[x, y] = match_score + max([0, *candidate_scores])
        chains = collinear_chains(matches, match_score // 2)
        first_chain = [matches[index] for index in chains[0]]
        assert match_score * len(first_chain) - sum(first_chain[-1]) + sum(
            first_chain[0]
        ) == max(best_scores.values())
        assert all(i < x and j < y for (i, j), (x, y) in pairwise(first_chain))
        assert sorted(index for chain in chains for index in chain) == list(
            range(len(matches))
        )


def test_alignment_includes_anchors_and_extends_between_and_beyond_them():
    runs = align("abcXdefghijklmn", "ZZabcdefgYYhijkmn", [(5, 6), (9, 12)])
    assert runs == [(0, 2, 3), (4, 5, 4), (8, 11, 4), (13, 15, 2)]


def test_finds_only_injected_passages_with_exact_bounds(spark):
    passage = generate_text(1, 120).split()
    other_passage = generate_text(2, 70).split()
    edited = [
        *passage[:30],
        "changed",
        *passage[31:60],
        "two",
        "more",
        *passage[60:90],
        *passage[91:],
    ]
    shuffled = random.Random(0).sample(passage, len(passage))
    bodies = [
        passage + other_passage,
        passage,
        edited,
        passage[:50],
        passage[:49],
        shuffled,
        other_passage + passage,
        [],
    ]
    texts = [
        f"{generate_text(10 + i, 40)} {' '.join(body)} {generate_text(30 + i, 40)}"
        for i, body in enumerate(bodies)
    ]
    assert sorted(
        find_passages(
            spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
        ).collect()
    ) == [
        (1, 0, 40, 120, 40, 120, 1.0),
        (2, 0, 40, 121, 40, 120, pytest.approx(118 / 122)),
        (3, 0, 40, 50, 40, 50, 1.0),
        (6, 0, 40, 70, 160, 70, 1.0),
        (6, 0, 110, 120, 40, 120, 1.0),
    ]


def test_removes_later_copies_with_edge_case_rows_and_all_seeds_in_earlier_docs(spark):
    passage = generate_text(1, 64)
    long_text = generate_text(2, 100_000)
    fragments = [
        (-end, " ".join(passage.split()[max(end - 30, 0) : end]))
        for end in range(20, 90, 4)
    ]
    copy_rows = [
        (i, f"{generate_text(i, 5)} {passage.upper()}") for i in range(100, 200)
    ]
    unchanged_rows = [
        *fragments,
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, "la " * 500),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [*unchanged_rows, *copy_rows, (None, long_text)], DOCUMENT_SCHEMA
        )
    )
    result_rows = remove_passages(docs_df).collect()
    expected = [
        *unchanged_rows,
        *((i, f"{generate_text(i, 5)} ") for i, _ in copy_rows),
        (None, ""),
    ]
    assert sorted(((row.doc_id, row.text) for row in result_rows), key=repr) == sorted(
        expected, key=repr
    )
    assert all(map(has_clashing_columns, result_rows))


def test_finds_shortest_passages_when_earlier_docs_contain_all_fragments(spark):
    rows, expected = [], []
    for n_words in (50, 51, 55, 60):
        passage = generate_text(n_words, n_words).split()
        rows += [
            (-100 * n_words - pos, " ".join(passage[pos : pos + 49]))
            for pos in range(n_words - 48)
        ]
        source_id, copy_id = n_words, 100 + n_words
        rows += [
            (
                i,
                f"{generate_text(1000 + i, 7)} {' '.join(passage)} {generate_text(2000 + i, 7)}",
            )
            for i in (source_id, copy_id)
        ]
        expected.append((copy_id, source_id, 7, n_words, 7, n_words, 1.0))
    assert (
        sorted(find_passages(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect())
        == expected
    )


def test_finds_densely_edited_copies_down_to_min_identity(spark):
    # Synthetic passages with deliberate word substitutions. The last pattern leaves no run of five matching words.
    patterns = [
        (60, range(5, 57, 10)),
        (60, range(4, 57, 7)),
        (50, [3, 7, 11, 15, 20, 25, 30, 35, 40, 45]),
    ]
    rows, expected = [], []
    for source_id, (n_words, edit_positions) in enumerate(patterns * 10):
        passage, copy_id = generate_text(source_id, n_words).split(), 100 + source_id
        edited = [
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        for i, words in ((source_id, passage), (copy_id, edited)):
            rows.append(
                (
                    i,
                    f"{generate_text(1000 + i, 7)} {' '.join(words)} {generate_text(2000 + i, 7)}",
                )
            )
        expected.append(
            (
                copy_id,
                source_id,
                7,
                n_words,
                7,
                n_words,
                pytest.approx(1 - len(edit_positions) / n_words),
            )
        )
    assert (
        sorted(find_passages(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect())
        == expected
    )


def test_finds_edited_copy_despite_earlier_excerpts_of_source(spark, monkeypatch):
    # Synthetic passages with one deliberate word substitution. Small blocks spread each seed across several block pairs.
    monkeypatch.setattr(fuzzy_passages, "_BLOCK_ROWS", 4)
    rows, expected = [], []
    for base_id in range(0, 200, 10):
        passage = generate_text(base_id, 60).split()
        versions = [
            *[passage[:45], passage[:49], passage[11:]] * 2,
            passage,
            [*passage[:30], "changed", *passage[31:]],
        ]
        rows += [
            (i, f"{generate_text(1000 + i, 7)} {' '.join(words)}")
            for i, words in enumerate(versions, base_id)
        ]
        expected.append(
            (base_id + 7, base_id + 6, 7, 60, 7, 60, pytest.approx(59 / 60))
        )
    assert (
        sorted(find_passages(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).collect())
        == expected
    )


def test_rejects_min_words_too_small_for_seed():
    with pytest.raises(ValueError, match="min_words"):
        PassageRules(min_words=15)


def test_periodic_text_copy_is_covered_by_few_passages(spark):
    text = "again and again " * 1000
    passages = find_passages(
        spark.createDataFrame([(0, text), (1, text)], DOCUMENT_SCHEMA)
    ).collect()
    assert {
        pos
        for row in passages
        for pos in range(row.first_word, row.first_word + row.n_words)
    } == set(range(3000))
    assert len(passages) < 70


def test_empty_table_has_no_passages(spark):
    assert find_passages(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()


def test_report_covers_verbatim_repeats_in_corpus(spark, medium):
    passages = queries.repeated_passages(spark, medium).collect()
    covered_positions = {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.first_word, row.first_word + row.n_words)
    }
    first_doc_by_hash, repeated_positions = {}, set()
    for doc in sorted(queries.read_table(spark, medium, "documents").collect()):
        words = split_words(doc.text)
        for pos in range(len(words) - 49):
            window = tuple(words[pos : pos + 50])
            if first_doc_by_hash.setdefault(hash(window), doc.doc_id) != doc.doc_id:
                repeated_positions.update((doc.doc_id, pos + i) for i in (0, 25, 49))
    assert repeated_positions
    assert {doc_id for doc_id, _ in repeated_positions} <= {
        row.doc_id for row in passages
    }
    assert len(repeated_positions & covered_positions) >= 0.99 * len(repeated_positions)
