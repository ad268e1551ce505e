"""Tests for assigning session IDs to new rows, covering the default and hot-key code paths."""

import random
from datetime import timedelta

import pytest

from sessionweave import SessionRules, enrich_logs, trace_decisions
from sessionweave.operators.enrich import prune_history
from sessionweave.operators.hot_keys import HOT_KEY_ROWS_SETTING
from sessionweave.schema import RAW_LOG_SCHEMA, SESSION_LOG_SCHEMA
from sessionweave.scratch import SMALL_INPUT_SETTING
from tests.support import model
from tests.support.compare import to_multiset, get_final_adaptive_plan
from tests.support.model import DAY_MS, SESSION_GAP_MS, MINUTE_MS
from tests.support.tables import (
    PREVIOUS_NOON_MS,
    generate_random_history,
    generate_random_logs,
)

LONG_MAX = 2**63 - 1


def session_id_at(offset):
    return f"d#p#{PREVIOUS_NOON_MS + offset}"


# Each case lists history rows as (offset, event, session ID), then new rows as (offset, event, expected session ID).
CASES = {
    "nothing in, nothing out": ([], []),
    "history alone gives nothing": ([(0, "a", "S")], []),
    "a technical event alone is in no session": ([], [(0, "e", "n/a")]),
    "a pause of exactly the gap continues": (
        [],
        [
            (0, "a", session_id_at(0)),
            (SESSION_GAP_MS, "d", session_id_at(0)),
            (SESSION_GAP_MS, "a", session_id_at(0)),
        ],
    ),
    "one millisecond more breaks": (
        [],
        [
            (0, "a", session_id_at(0)),
            (SESSION_GAP_MS + 1, "d", "n/a"),
            (SESSION_GAP_MS + 2, "a", session_id_at(SESSION_GAP_MS + 2)),
        ],
    ),
    "the next day is a new session": (
        [],
        [
            (0, "a", session_id_at(0)),
            (DAY_MS + 30_000, "a", session_id_at(DAY_MS + 30_000)),
        ],
    ),
    "user events extend": (
        [],
        [
            (0, "a", session_id_at(0)),
            (200_000, "b", session_id_at(0)),
            (450_000, "d", session_id_at(0)),
        ],
    ),
    "technical events do not extend": (
        [],
        [
            (0, "a", session_id_at(0)),
            (240_000, "j", session_id_at(0)),
            (360_000, "d", "n/a"),
            (510_000, "a", session_id_at(510_000)),
        ],
    ),
    "a technical event tied with the start is inside": (
        [],
        [(0, "A", session_id_at(0)), (0, "a", session_id_at(0))],
    ),
    "a foreign id is continued verbatim": (
        [(-MINUTE_MS, "d", "other#thing#0")],
        [(MINUTE_MS, "a", "other#thing#0"), (361_000, "a", session_id_at(361_000))],
    ),
    "a stored technical row keeps the session alive": (
        [(0, "a", "S"), (4 * MINUTE_MS, "j", "S")],
        [(8 * MINUTE_MS, "d", "S")],
    ),
    "a stored outside row is not continued": (
        [(-4 * MINUTE_MS, "g", "n/a")],
        [(0, "a", session_id_at(0))],
    ),
    "a stored outside row ends the session": (
        [(MINUTE_MS, "j", "n/a")],
        [(0, "a", session_id_at(0)), (2 * MINUTE_MS, "d", "n/a")],
    ),
    "a late head gets an id of its own": (
        [(3 * MINUTE_MS, "a", "S")],
        [(0, "a", session_id_at(0)), (200_000, "d", "S")],
    ),
    "of tied stored rows the greatest id wins": (
        [(0, "a", "n/a"), (0, "a", "A"), (0, "d", "B")],
        [(0, "d", "B")],
    ),
    "a stored id is carried for hours": (
        [(0, "a", "S")],
        [(step * SESSION_GAP_MS, "b", "S") for step in range(1, 40)],
    ),
}


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request, configure):
    if request.param == "hot":
        configure({HOT_KEY_ROWS_SETTING: 0})


def create_input_dfs(spark, raw_rows, history_rows):
    return spark.createDataFrame(raw_rows, RAW_LOG_SCHEMA), spark.createDataFrame(
        history_rows, SESSION_LOG_SCHEMA
    )


def generate_raw_and_history(seed):
    rng = random.Random(seed)
    keys = [("rig", "p")] * 5 + [
        (f"d{i}", product) for i in range(8) for product in "pq"
    ]
    days = [model.EPOCH + timedelta(days=offset) for offset in range(3)]
    return generate_random_logs(rng, keys, 250, days), generate_random_history(
        rng, generate_random_logs(rng, keys, 90, days)
    )


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize(("history", "new"), CASES.values(), ids=CASES)
def test_assigns_expected_session_ids(spark, history, new):
    expected = [
        ("d", PREVIOUS_NOON_MS + offset, event, "p", session_id)
        for offset, event, session_id in new
    ]
    history_rows = [
        ("d", PREVIOUS_NOON_MS + offset, event, "p", session_id)
        for offset, event, session_id in history
    ]
    assert to_multiset(
        enrich_logs(
            *create_input_dfs(spark, [row[:4] for row in expected], history_rows)
        )
    ) == to_multiset(expected)


def test_sessionizes_each_device_and_product_independently(spark):
    expected = [
        ("phone", 0, "a", "mail", "phone#mail#0"),
        ("phone", 30_000, "b", "maps", "phone#maps#30000"),
        ("tablet", MINUTE_MS, "a", "mail", "tablet#mail#60000"),
        ("phone", 3 * MINUTE_MS, "d", "mail", "phone#mail#0"),
        ("tablet", 3 * MINUTE_MS, "d", "maps", "n/a"),
    ]
    raw_df, empty_history_df = create_input_dfs(
        spark, [row[:4] for row in expected], []
    )
    assert (
        to_multiset(enrich_logs(raw_df, empty_history_df))
        == to_multiset(enrich_logs(raw_df))
        == to_multiset(expected)
    )


@pytest.mark.usefixtures("either_path")
def test_history_row_with_null_session_id_is_treated_as_new(spark):
    result_df = enrich_logs(
        *create_input_dfs(
            spark,
            [("d", MINUTE_MS, "d", "p"), (None, 0, "a", "p")],
            [("d", 0, "a", "p", None)],
        )
    )
    assert to_multiset(result_df) == to_multiset(
        [("d", 0, "a", "p", "d#p#0"), ("d", MINUTE_MS, "d", "p", "d#p#0")]
    )


@pytest.mark.parametrize("hot_key_rows", [0, 200, 10**6])
@pytest.mark.parametrize(
    "rules",
    [
        SessionRules(),
        SessionRules(strict_clock=True),
        SessionRules(gap_minutes=1, user_events=("c",)),
        SessionRules(gap_minutes=30, strict_clock=True),
    ],
    ids=["default", "strict", "short gap", "long gap"],
)
def test_trace_decisions_matches_reference_model(spark, configure, rules, hot_key_rows):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    raw_rows, history_rows = generate_raw_and_history(
        seed=hot_key_rows + rules.gap_minutes
    )
    expected = model.trace_session_assignment(
        raw_rows, history_rows, rules.gap_ms, rules.user_events, rules.strict_clock
    )
    expected_with_start_flag = [
        (*row, row[2] in rules.user_events and row[-1] != "continued")
        for row in expected
    ]
    assert to_multiset(
        trace_decisions(*create_input_dfs(spark, raw_rows, history_rows), rules)
    ) == to_multiset(expected_with_start_flag)


@pytest.mark.parametrize("gap_minutes", [0, 1, 5, 90])
def test_enrich_without_history_matches_reference_model(spark, gap_minutes):
    raw_rows, _ = generate_raw_and_history(seed=gap_minutes)
    result_df = enrich_logs(
        spark.createDataFrame(raw_rows, RAW_LOG_SCHEMA), None, SessionRules(gap_minutes)
    )
    assert to_multiset(result_df) == to_multiset(
        model.enrich(raw_rows, gap=gap_minutes * MINUTE_MS)
    )


@pytest.mark.parametrize("strict_clock", [False, True])
@pytest.mark.parametrize("gap_minutes", [-1, 0, 5, 90])
def test_pruning_history_does_not_change_session_ids(spark, gap_minutes, strict_clock):
    raw_rows, history_rows = generate_raw_and_history(seed=gap_minutes)
    raw_rows, history_rows = raw_rows[:300], history_rows + [
        ("d0", 9 * DAY_MS, "a", "p", "far away"),
        ("idle", 0, "a", "p", "no new rows"),
    ]
    rules = SessionRules(gap_minutes, strict_clock=strict_clock)
    pruned_history = prune_history(
        *create_input_dfs(spark, raw_rows, history_rows), rules
    ).collect()
    assert to_multiset(pruned_history) <= to_multiset(history_rows[:-2])
    results = [
        to_multiset(
            model.enrich(raw_rows, rows, gap=rules.gap_ms, strict_clock=strict_clock)
        )
        for rows in (pruned_history, history_rows)
    ]
    assert results[0] == results[1]


def test_in_order_incremental_runs_match_single_run_with_strict_clock(spark):
    rules = SessionRules(strict_clock=True)
    raw_df = spark.createDataFrame(generate_raw_and_history(seed=1)[0], RAW_LOG_SCHEMA)
    first_run_df = enrich_logs(raw_df.filter(raw_df.timestamp < DAY_MS), None, rules)
    second_run_df = enrich_logs(
        raw_df.filter(raw_df.timestamp >= DAY_MS), first_run_df, rules
    )
    assert to_multiset(first_run_df) + to_multiset(second_run_df) == to_multiset(
        enrich_logs(raw_df)
    )


@pytest.mark.usefixtures("either_path")
def test_extreme_timestamps_do_not_overflow(spark):
    raw_rows = [
        ("d", ts, event, "p")
        for ts in (-LONG_MAX - 1, -LONG_MAX, -1, LONG_MAX - 1, LONG_MAX)
        for event in "ad"
    ]
    raw_df, empty_history_df = create_input_dfs(spark, raw_rows, [])
    assert (
        to_multiset(enrich_logs(raw_df, empty_history_df))
        == to_multiset(enrich_logs(raw_df))
        == to_multiset(model.enrich(raw_rows))
    )


def test_supports_int32_timestamps(spark):
    raw_df = spark.createDataFrame(
        [("d", 1, "a", "p")],
        "device_id string, timestamp int, event string, product string",
    )
    assert to_multiset(enrich_logs(raw_df)) == {("d", 1, "a", "p", "d#p#1"): 1}


@pytest.mark.usefixtures("either_path")
def test_preserves_extra_columns(spark):
    raw_df = spark.createDataFrame(
        [("d", 1, "a", "p", "x.csv"), ("d", 1, "a", "p", None)],
        [*RAW_LOG_SCHEMA.names, "file"],
    )
    history_df = spark.createDataFrame([("d", 0, "a", "p", "S")], SESSION_LOG_SCHEMA)
    assert to_multiset(enrich_logs(raw_df, history_df)) == to_multiset(
        [("d", 1, "a", "p", "x.csv", "S"), ("d", 1, "a", "p", None, "S")]
    )


@pytest.mark.parametrize("has_history", [True, False])
def test_non_hot_keys_use_one_shuffle_and_one_sort(spark, has_history):
    raw_df, history_df = create_input_dfs(spark, *generate_raw_and_history(seed=2))
    plan = get_final_adaptive_plan(
        enrich_logs(raw_df, history_df if has_history else None)
    )
    assert (plan.count("Exchange "), plan.count(" Sort [")) == (1, 1)


def test_heavily_duplicated_rows_are_enriched_across_multiple_partitions(
    spark, configure
):
    configure(
        {
            SMALL_INPUT_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 64})
    raw_df = spark.range(200_000, numPartitions=8).selectExpr(
        "string(least(id, 50))", "0L", "'a'", "'p'"
    )
    enriched_df = enrich_logs(raw_df.toDF(*RAW_LOG_SCHEMA.names)).selectExpr(
        "session_id", "spark_partition_id() AS task"
    )
    partition_counts = enriched_df.groupBy("session_id", "task").count().collect()
    hot_key_counts = [
        n_rows for session_id, _, n_rows in partition_counts if session_id == "50#p#0"
    ]
    assert sum(hot_key_counts) == 199_950 and max(hot_key_counts) <= 50_000


def test_hot_key_path_reuses_shuffle_for_aggregation_and_id_assignment(
    spark, configure
):
    configure({HOT_KEY_ROWS_SETTING: 200})
    assert "ReusedExchange" in get_final_adaptive_plan(
        enrich_logs(*create_input_dfs(spark, *generate_raw_and_history(seed=2)))
    )
