import random
import re
from collections import Counter

from sessionweave.llm import queries
from sessionweave.llm.quality import judge_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    has_clashing_columns,
    has_native_plan,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def run_quality_checks(spark, texts):
    return sorted(
        judge_documents(
            spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
        ).collect()
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "b\n", "b\n", "\n", "😀\t", "#|\r\n", "\u00a0\x0b"]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, 8)], k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(0, 100_000) + " again" * 50_000,
    ]
    assert [
        tuple(row[name] for name in METRIC_COLUMNS)
        for row in run_quality_checks(spark, texts)
    ] == list(map(brute_force, texts))


def test_removes_low_quality_lines_and_keeps_prose(spark):
    valid_lines = [
        generate_text(1, 60),
        "",
        'She said "it works."',
        f"{generate_text(2, 30)} trailing",
        "これは文です。",
    ]
    invalid_lines = {
        "navigation": ["Home | News | Shop | Help.", "» Back to top!"],
        "boilerplate": ["© Nobody. All Rights Reserved."],
        "punctuation": [
            "a heading without an end",
            "BUY!! NOW!! CHEAP!!",
            "a### b$$$ c.",
        ],
    }
    (row,) = run_quality_checks(
        spark,
        [
            "\n".join(
                [
                    *invalid_lines["navigation"],
                    *valid_lines,
                    *invalid_lines["boilerplate"],
                    *invalid_lines["punctuation"],
                ]
            )
        ],
    )
    assert row.kept
    assert row.clean_text == "\n".join(valid_lines)
    assert {reason: row[f"n_{reason}_lines"] for reason in invalid_lines} == {
        reason: len(lines) for reason, lines in invalid_lines.items()
    }


def test_rejects_document_when_over_40_percent_of_words_are_removed(spark):
    rows = run_quality_checks(
        spark,
        [
            f"{generate_text(1, 60)}\n{generate_text(2, n_removed)[:-1]}"
            for n_removed in (40, 41)
        ],
    )
    assert [(row.n_lost_words, row.base_failed, row.kept) for row in rows] == [
        (40, False, True),
        (41, False, False),
    ]


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [(None, None), (1, generate_text(1, 20)), (1, generate_text(1, 20))],
            DOCUMENT_SCHEMA,
        )
    )
    rows = judge_documents(docs.selectExpr("*", "'old' AS kept")).collect()
    assert [row.kept for row in rows] == [False, True, True]
    assert all(map(has_clashing_columns, rows))
    assert judge_documents(docs.limit(0)).isEmpty()


def test_report_matches_quality_labels_using_native_plan_without_shuffle(spark, medium):
    report = queries.document_quality(spark, medium)
    assert has_native_plan(report)
    assert "Exchange" not in get_physical_plan(report)
    rows = (
        report.join(queries.read_table(spark, medium, "labels"), "doc_id")
        .filter("n_words >= 20")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.95 * len(rows)
