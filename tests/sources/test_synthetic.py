"""Tests for the synthetic log generator used in load testing."""

from itertools import pairwise

from sessionweave.sources.synthetic import Workload, generate_logs
from tests.support import model
from tests.support.compare import to_multiset
from tests.support.tables import RUN_DATE


def test_generated_logs_match_workload_spec(spark):
    logs = generate_logs(
        spark, RUN_DATE, Workload(n_rows=210_000, n_devices=30)
    ).toPandas()
    timestamps = sorted(logs.timestamp)
    assert (len(timestamps), timestamps[0]) == (
        210_000,
        model.start_of_day_ms(RUN_DATE),
    )
    assert {later - earlier for earlier, later in pairwise(timestamps)} == set(
        range(1, 101)
    )
    assert set(logs.device_id) == {f"device{number}" for number in range(1, 31)}
    assert set(logs["product"]) == {f"product{number}" for number in range(1, 51)}
    event_frequencies = logs.event.value_counts(normalize=True)
    assert set(event_frequencies.index) == set("abcdefghijk")
    assert (event_frequencies - 1 / 11).abs().max() < 0.005


def test_seed_determines_rows_regardless_of_parallelism(spark, configure):
    def generate_rows(seed):
        return to_multiset(
            generate_logs(spark, RUN_DATE, Workload(n_rows=500, seed=seed))
        )

    baseline_rows = generate_rows(seed=1)
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 5}
    )
    assert generate_rows(seed=1) == baseline_rows != generate_rows(seed=2)
