"""Tests for SparkSession setup, concurrent jobs, predicate pushdown and column pruning."""

from threading import Barrier

import pytest

from sessionweave import find_sessions
from sessionweave.sources.snapshot import Snapshot
from sessionweave.spark import build_session, run_concurrently
from tests.support.compare import get_physical_plan
from tests.support.faults import SimulatedCrash
from tests.support.tables import RUN_DATE


def test_tuning_defaults_do_not_override_existing_config(spark, configure):
    overrides = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    configure(overrides)
    assert (
        build_session().conf.getAll.items()
        >= {**overrides, "spark.sql.shuffle.partitions": "8"}.items()
    )


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc, start_barrier = spark.sparkContext, Barrier(2)

    def get_job_description():
        start_barrier.wait(timeout=30)
        return sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, get_job_description, get_job_description) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setJobDescription(None)


def test_error_propagates_only_after_other_jobs_finish(spark):
    counts = []

    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]


def test_find_sessions_pushes_down_filters_and_prunes_columns(spark, configure, small):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_physical_plan(find_sessions(Snapshot(spark, small).delivery(RUN_DATE)))
    assert "EqualTo(arrival_date,2021-04-14)" in plan and "In(event, [a,b,c])" in plan
    assert "file_path" not in plan
