"""Collect a job's per-stage shuffle and memory metrics from the Spark status store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    tasks: int
    rows_received: int
    rows_shuffled: int
    bytes_shuffled: int
    rows_written: int
    memory: int


def collect_stage_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> list[StageMetrics]:
    """Run the job and return metrics for each stage it completed."""
    previous_stages = _get_completed_stages(spark)
    job()
    return [
        StageMetrics(
            stage.numTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.shuffleWriteBytes(),
            stage.outputRecords(),
            stage.peakExecutionMemory(),
        )
        for stage in _get_completed_stages(
            spark, after=previous_stages[0].stageId() if previous_stages else -1
        )
    ]


def _get_completed_stages(spark: SparkSession, after: int | None = None) -> list:
    """Return completed stages with IDs greater than ``after``, newest first, or only the latest if ``after`` is None."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    status_filter = jvm.java.util.Collections.singletonList(
        jvm.org.apache.spark.status.api.v1.StageStatus.COMPLETE
    )
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(status_filter, False, False, no_quantiles, jvm.java.util.ArrayList())
        .iterator()
    )
    completed_stages = []
    while stages.hasNext():
        stage = stages.next()
        if after is None:
            return [stage]
        if stage.stageId() <= after:
            break
        completed_stages.append(stage)
    return completed_stages
