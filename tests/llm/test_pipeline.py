from collections import Counter

import corpus_pipeline
from sessionweave.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    has_clashing_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark):
    text_a, text_b, text_c, passage = (generate_text(seed, 150) for seed in range(4))
    texts = {
        1: f"{text_a}\nHome | News | Shop",
        2: replace_random_words(text_a, 2, 0),
        3: "BUY!! NOW!! " * 40,
        4: None,
        5: f"{text_b}\n{passage}",
        6: f"{passage}\n{text_c}",
        7: passage,
        None: generate_text(9, 20_000),
    }
    rows = [
        (doc_id, text, None, "web" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:1], DOCUMENTS_SCHEMA)
    )
    docs_df = docs_df.selectExpr(
        "*", "'own' AS kept", "'own' AS spans", "'own' AS shard"
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        stage_outputs.append(docs_df.collect())
        assert all(
            has_clashing_columns(row) and row.kept == row.spans == row.shard == "own"
            for row in stage_outputs[-1]
        )

    cleaned, deduplicated, repeats_removed, mixed, encoded = stage_outputs
    assert Counter(row.doc_id for row in cleaned) == Counter([1, 1, 2, 5, 6, 7, None])
    assert Counter(row.doc_id for row in deduplicated) == Counter([1, 5, 6, 7, None])
    assert {row.doc_id: row.text for row in repeats_removed} == {
        1: text_a,
        5: texts[5],
        6: f"\n{text_c}",
        None: texts[None],
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in encoded) == {1: 3, 5: 3, 6: 3, None: 1}
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result_df.isEmpty()
