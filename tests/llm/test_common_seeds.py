"""Test that frequent seeds may increase runtime but keep disk usage proportional to the input. All texts are synthetic."""

from sessionweave import scratch
from sessionweave.llm import fuzzy_passages, runtime
from sessionweave.llm.frames import DOC_KEY_TYPE, doc_key
from sessionweave.llm.fuzzy_passages import DEFAULT_PASSAGE_RULES, find_passages
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support.work import measured


def test_common_line_is_not_shuffled_once_per_block(spark, monkeypatch):
    original_write = scratch._write_and_read
    shuffled_row_counts = []

    def write_with_metrics(df, directory):
        with measured(spark) as metrics:
            written_df = original_write(df, directory)
        shuffled_row_counts.append(metrics.shuffled_rows)
        return written_df

    monkeypatch.setattr(scratch, "_write_and_read", write_with_metrics)
    monkeypatch.setattr(fuzzy_passages, "_BLOCK_ROWS", 4)
    monkeypatch.setattr(runtime, "_MIN_WAVE_BYTES", 1 << 20, raising=False)
    docs_df = spark.createDataFrame(
        [(i, f"page{i} all rights are reserved") for i in range(200)], DOCUMENT_SCHEMA
    )
    assert find_passages(docs_df).isEmpty()
    assert 0 < max(shuffled_row_counts) < 7_500


def test_finds_each_source_once_across_blocks_and_waves(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_passages, "_BLOCK_ROWS", 2)
    monkeypatch.setattr(
        fuzzy_passages,
        "waves",
        lambda _total_bytes, _wave_bytes, *keys: runtime.waves(2 << 40, 1 << 40, *keys),
    )
    runtime.prepare_workers(spark)
    docs_df = spark.createDataFrame(
        [(i, generate_text(0, 60)) for i in range(9)], DOCUMENT_SCHEMA
    )
    texts_df = docs_df.select(doc_key().alias("doc"), "text")
    rules = DEFAULT_PASSAGE_RULES
    seeds_df = texts_df.selectExpr(
        "doc",
        "0 AS at",
        "1L AS seed",
        "int(NULL) AS before",
        "doc.id % 3 > 0 AS is_open",
    )
    bounds_schema = (
        "first_word int, n_words int, source_first_word int, source_n_words int"
    )
    known_passages_df = spark.createDataFrame(
        [],
        f"doc {DOC_KEY_TYPE}, source {DOC_KEY_TYPE}, {bounds_schema}, identity double",
    )
    with runtime.workspace(spark) as materialize:
        contexts_df = fuzzy_passages._build_seed_contexts(
            seeds_df,
            fuzzy_passages._find_uncovered_seeds(seeds_df),
            texts_df,
            rules,
            materialize,
        )
        first_matches_df = fuzzy_passages._find_dense_matches(
            contexts_df, 0, rules, materialize, first_only=True
        )
        assert sorted(first_matches_df.select("doc.id", "source.id").collect()) == [
            (i, 0) for i in range(9) if i % 3
        ]
        passages_df = fuzzy_passages._find_passages_from_all_sources(
            contexts_df, known_passages_df, texts_df, 0, rules, materialize
        )
        expected = [
            (i, source_id, 60) for i in range(9) if i % 3 for source_id in range(i)
        ]
        assert (
            sorted(passages_df.select("doc.id", "source.id", "n_words").collect())
            == expected
        )
