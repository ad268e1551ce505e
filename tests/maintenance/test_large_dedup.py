"""Tests for deduplicating a large store that contains few duplicates."""

from sessionweave.maintenance.dedup import remove_copies
from sessionweave.scratch import SMALL_INPUT_SETTING
from tests.support.compare import to_multiset
from tests.support.work import measured


def test_unique_events_are_shuffled_only_as_hashes_and_on_write(
    spark, configure, make_store
):
    configure({SMALL_INPUT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(f"d{ts % 500}", ts, "a", "p", "S") for ts in range(10_000)]
    store = make_store([*rows, rows[0], (*rows[1][:4], "n/a")])
    with measured(spark) as metrics:
        duplicates = remove_copies(store)
    assert (to_multiset(duplicates), to_multiset(store.read())) == (
        to_multiset([(*rows[0], 2, 1), (*rows[1], 2, 2)]),
        to_multiset(rows),
    )
    assert metrics.shuffled_rows < 2.5 * len(rows)
