"""Collect Spark stage metrics for a block of code from the driver's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Total shuffled rows, maximum tasks per stage, and the highest stage average of rows sorted or hashed per task."""

    shuffled_rows: int = 0
    most_tasks: int = 0
    held_rows: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a ``WorkloadMetrics`` that is populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        # In a long-running session, Spark evicts skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id) is None:
            continue
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())
        n_rows = max(stage.shuffleWriteRecords(), stage.outputRecords())
        if stage.peakExecutionMemory():
            metrics.held_rows = max(
                metrics.held_rows, n_rows / stage.numCompleteTasks()
            )
