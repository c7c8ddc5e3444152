"""Collect Spark execution metrics for an action."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the metrics of every stage started while it ran, from any thread."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    context.listenerBus().waitUntilEmpty()
    job_infos = filter(
        None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def count_completed_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )


def count_threads_started(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the JVM threads started during the action.

    Hadoop starts a thread for each subprocess it runs, so this is an upper bound on the number of subprocesses.
    """
    thread_bean = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()
    initial_count = thread_bean.getTotalStartedThreadCount()
    action()
    return thread_bean.getTotalStartedThreadCount() - initial_count


def count_files_listed(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the files returned to the Spark driver by file listings during the action."""
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    initial_count = files_discovered.getCount()
    action()
    return files_discovered.getCount() - initial_count


def most_rows_in_a_task(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )
