"""Test that operators that add columns preserve input columns of any name and type, under any downstream projection."""

import pytest

from sessionweave.llm.exact_repeats import cut_repeats
from sessionweave.llm.mixing import Mix
from sessionweave.llm.near_duplicates import drop_near_duplicates
from sessionweave.llm.quality import judge_documents
from sessionweave.llm.sharding import equal_weights, build_shard_manifest
from sessionweave.scratch import materialize
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns

OPERATORS = {
    "quality": judge_documents,
    "repeats": cut_repeats,
    "near duplicates": drop_near_duplicates,
    "mixing": lambda docs_df: Mix(docs_df, {None: 1}).documents(),
    "sharding": lambda docs_df: build_shard_manifest(
        docs_df, "doc_id", equal_weights(2)
    ),
}


@pytest.fixture(scope="module")
def docs(spark):
    df = with_conflicting_columns(
        spark.createDataFrame(
            [(i, generate_text(i, 100)) for i in range(3)], DOCUMENT_SCHEMA
        )
    )
    edge_case_exprs = [
        "string(NULL) AS source",
        "map('k', doc_id) AS tags",
        "array(doc_id) AS `a.b c`",
        "struct(doc_id) AS hash",
    ]
    return materialize(df.selectExpr("*", *edge_case_exprs), "documents")


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_preserves_input_columns(docs, operator):
    result_df = operator(docs)
    for names in (docs.columns, ["doc"], ["hash", "row", "text"]):
        columns = [f"`{name}`" for name in names]
        assert sorted(map(repr, result_df.select(columns).collect())) == sorted(
            map(repr, docs.select(columns).collect())
        )
    assert result_df.count() == len(result_df.collect()) == 3
