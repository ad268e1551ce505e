"""Tests for withdrawing a small ingested batch from a large store."""

from sessionweave.maintenance.withdrawal import withdraw_day
from sessionweave.scratch import SMALL_INPUT_SETTING
from sessionweave.sources.landing import MARKER_SUFFIX, LandingArea
from tests.support.compare import to_multiset
from tests.support.tables import RUN_DATE
from tests.support.work import measured


def test_rows_of_unaffected_devices_are_shuffled_only_on_write(
    spark, configure, make_store, tmp_path
):
    configure({SMALL_INPUT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    unaffected_rows = [(f"d{ts % 500}", ts, "a", "p", "S") for ts in range(10_000)]
    store = make_store(
        [*unaffected_rows, ("x", 1, "a", "p", "x#p#1"), ("x", 2, "a", "p", "x#p#1")]
    )
    landing = LandingArea(spark, str(tmp_path / "raw"))
    landing.fs.write_bytes(
        file := f"{landing.folder(RUN_DATE)}/x.csv",
        b"device_id,timestamp,event,product\nx,1,a,p\n",
    )
    landing.fs.touch(file + MARKER_SUFFIX)
    with measured(spark) as metrics:
        withdraw_day(landing, store, RUN_DATE)
    assert to_multiset(store.read()) == to_multiset(
        [*unaffected_rows, ("x", 2, "a", "p", "x#p#2")]
    )
    assert metrics.shuffled_rows < 1.5 * len(unaffected_rows)
