import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from sessionweave.llm import queries
from sessionweave.llm.exact_repeats import cut_repeats, longest_previous_factors
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts, length, keep_first):
    """Return the removed spans and remaining bytes of each text by counting every window of ``length`` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + length]
        for data in encoded_texts
        for pos in range(len(data) - length + 1)
    )
    seen, results = set(), []
    for data in encoded_texts:
        covered = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            window = data[pos : pos + length]
            if window_counts[window] > 1:
                if window in seen or not keep_first:
                    covered[pos : pos + length] = b"\x01" * length
                seen.add(window)
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        kept_bytes = bytes(
            byte
            for byte, is_covered in zip(data, covered, strict=True)
            if not is_covered
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def extract_results(rows):
    return [([tuple(span) for span in row.spans], bytes(row.kept)) for row in rows]


def test_longest_previous_factors_match_brute_force():
    text = "".join(random.Random(0).choices("ab", k=200)) + "a" * 30
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])

    def common_prefix_length(i, j):
        return len(os.path.commonprefix([text[i:], text[j:]]))

    factors = longest_previous_factors(
        np.array(suffix_array),
        np.array([common_prefix_length(*pair) for pair in pairwise(suffix_array)]),
    )
    assert factors.tolist() == [
        max((common_prefix_length(pos, prev_pos) for prev_pos in range(pos)), default=0)
        for pos in suffix_array
    ]


@pytest.mark.parametrize(
    ("keep_first", "max_variants"), [(True, 1000), (True, 1), (False, 2)]
)
def test_dense_repeats_match_brute_force_regardless_of_hot_anchor_splitting(
    spark, keep_first, max_variants
):
    rng = random.Random(1)

    def generate_noise(max_length):
        return "".join(rng.choices("abé", k=rng.randint(0, max_length)))

    passage = "the same words in a third of all texts"
    texts = [
        generate_noise(30)
        + passage[rng.randint(0, 9) :] * (i % 3 == 0)
        + generate_noise(300)
        for i in range(120)
    ]
    texts += [
        None,
        "",
        "a" * 15,
        "b" * 500,
        "xyz" * 100,
        "xyz" * 7,
        texts[4],
        texts[5][20:],
        "c".join(["ab" * 40] * 2),
    ]
    docs_df = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    result_df = cut_repeats(
        docs_df, 16, keep_first, whole_characters=False, max_variants=max_variants
    )
    assert extract_results(sorted(result_df.collect())) == brute_force(
        texts, 16, keep_first
    )


def test_cut_repeats_handles_edge_case_rows(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    duplicate_text = generate_text(3, 100)
    rows = [
        (None, text_a),
        (1, text_a),
        (2, f"é{text_b}é"),
        (3, f"©{text_b}è"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, None),
        (6, "z" * 2_000_000),
        (7, text_a[:300]),
        (8, text_a[300:600]),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "0 AS kept")
    result_rows = cut_repeats(docs_df).collect()
    assert all(map(has_clashing_columns, result_rows))
    changed_texts = {None: "", 3: "©è", 5: "", 6: "z"}
    expected = [(doc_id, changed_texts.get(doc_id, text)) for doc_id, text in rows]
    assert Counter((row.doc_id, row.kept.decode()) for row in result_rows) == Counter(
        expected
    )


def test_report_matches_brute_force_on_corpus(spark, small):
    docs = sorted(
        queries.read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        docs, brute_force([doc.text for doc in docs], 400, False), strict=True
    ):
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.repeated_bytes(spark, small).collect()) == expected
    assert any(n_removed for _, _, n_removed, *_ in expected)
