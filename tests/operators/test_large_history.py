"""Tests for pruning a large session history."""

from sessionweave.operators import bloom
from sessionweave.operators.enrich import prune_history
from sessionweave.schema import RAW_LOG_SCHEMA, SESSION_LOG_SCHEMA
from sessionweave.scratch import SMALL_INPUT_SETTING
from tests.support.compare import to_multiset
from tests.support.work import measured


def test_prune_history_avoids_shuffling_full_history(spark, configure, monkeypatch):
    configure({SMALL_INPUT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    history_rows = [
        ("unlabelled", 0, "a", "p", None),
        *((f"d{n}", 0, "a", "p", f"S{n}") for n in range(10_000)),
    ]
    raw_df = spark.createDataFrame(
        [(f"d{n}", 1, "a", "p") for n in range(50)], RAW_LOG_SCHEMA
    )
    history_df = spark.createDataFrame(history_rows, SESSION_LOG_SCHEMA)
    required_rows = to_multiset(history_rows[:51])
    with measured(spark) as metrics:
        retained_rows = to_multiset(prune_history(raw_df, history_df))
    assert (
        required_rows <= retained_rows <= to_multiset(history_rows)
        and retained_rows.total() < 500
    )
    assert metrics.shuffled_rows < 500

    monkeypatch.setattr(bloom, "_MAX_KEYS_PER_WORD", 0)
    assert to_multiset(prune_history(raw_df, history_df)) == required_rows
