"""Check that each query with a definition in its package's ``sql`` module returns the same result as that SQL."""

import re
from importlib import import_module

import pytest
from tests.support.compare import assert_matches_sql, get_physical_plan


def iter_sql_definitions(*query_names):
    for package in (
        "plans",
        "audits",
        "maintenance",
        "analytics",
        "streaming",
        "models",
    ):
        queries = import_module(f"sessionweave.{package}.queries")
        for name, statement in vars(
            import_module(f"sessionweave.{package}.sql")
        ).items():
            if (
                name.isupper()
                and hasattr(queries, name.lower())
                and (not query_names or name.lower() in query_names)
            ):
                yield pytest.param(
                    getattr(queries, name.lower()), statement, id=name.lower()
                )


@pytest.mark.parametrize(("query", "statement"), list(iter_sql_definitions()))
def test_query_matches_sql_definition(spark, snapshot, query, statement):
    result_df = query(spark, snapshot)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, statement, snapshot)
