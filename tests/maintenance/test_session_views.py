"""Tests for session table upserts and session fragment stitching."""

import pyarrow.parquet as pq

from sessionweave.maintenance.session_table import SessionTable
from sessionweave.maintenance.stitching import stitch_fragments
from sessionweave.schema import SESSION_LOG_SCHEMA
from tests.support.compare import to_multiset, list_visible_files
from tests.support.model import DAY_MS, SESSION_GAP_MS


def session_logs(spark, rows):
    return spark.createDataFrame(
        [("d", ts, event, "p", session_id) for ts, event, session_id in rows],
        SESSION_LOG_SCHEMA,
    )


def test_upsert_updates_and_inserts_sessions_idempotently(spark, tmp_path):
    table = SessionTable(spark, str(tmp_path))
    table.load(
        session_logs(
            spark,
            [
                (0, "a", "old"),
                (5 * DAY_MS, "a", "grows"),
                (1, "e", "n/a"),
                (2, "e", None),
            ],
        )
    )
    initial_files = list_visible_files(tmp_path)

    batch_df = session_logs(
        spark,
        [
            (5 * DAY_MS - 1, "a", "grows"),
            (5 * DAY_MS + 1, "e", "grows"),
            (9 * DAY_MS, "a", "new"),
        ],
    )
    for _ in range(2):
        table.upsert(batch_df, "monday")
    assert initial_files <= list_visible_files(tmp_path)
    table.upsert(session_logs(spark, [(9 * DAY_MS + 1, "e", "new")]), "tuesday")

    assert to_multiset(table.read().drop("device_id", "product")) == to_multiset(
        [
            ("old", 0, 0, 1, 0, "unchanged"),
            ("grows", 5 * DAY_MS - 1, 5 * DAY_MS + 1, 3, 2, "updated"),
            ("new", 9 * DAY_MS, 9 * DAY_MS + 1, 2, 2, "inserted"),
        ]
    )


def test_upsert_writes_only_changed_sessions_until_deltas_exceed_base_table_size(
    spark, tmp_path
):
    def make_logs(n_sessions):
        return (
            spark.range(n_sessions)
            .selectExpr("string(id)", "id", "'a'", "'p'", "'s'")
            .toDF(*SESSION_LOG_SCHEMA.names)
        )

    table = SessionTable(spark, str(tmp_path))
    written_row_counts = []
    table.load(make_logs(20_000))
    for batch_id, n_sessions in enumerate([100, 100, 30_000, 100]):
        files_before = list_visible_files(tmp_path)
        table.upsert(make_logs(n_sessions), str(batch_id))
        written_row_counts.append(
            sum(
                pq.read_metadata(tmp_path / file).num_rows
                for file in list_visible_files(tmp_path) - files_before
            )
        )
    assert written_row_counts == [100, 100, 30_000, 30_100]
    assert to_multiset(table.read().select("n_rows", "new_rows")) == {
        (5, 4): 100,
        (2, 1): 19_900,
        (1, 1): 10_000,
    }


def test_stitches_long_chain_of_fragments_transitively(spark):
    # Each fragment has one user event at the start of its day and another within the session gap of the next day's fragment.
    chain_rows = [
        (ts, "a", f"part {day}")
        for day in range(40)
        for ts in (day * DAY_MS, (day + 1) * DAY_MS - SESSION_GAP_MS)
    ]
    edge_cases = [
        (-5, "e", "part 7"),
        (SESSION_GAP_MS + 1, "a", "just too far"),
        (0, "e", "no user event"),
    ]
    stitched_df = stitch_fragments(session_logs(spark, chain_rows + edge_cases))
    assert to_multiset(stitched_df) == to_multiset(
        ("d", "p", f"part {day}", "part 7", 40) for day in range(40)
    )
