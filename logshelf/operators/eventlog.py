"""The documented analyses of Spark event logs, as DataFrame transformations.

Each function takes event records read from an event-log table (JSON records plus
``dt``, ``hour`` and ``app_id``) with at least the fields its schema constant names,
and returns the report. Field names keep the listener's spelling, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOB_END = "SparkListenerJobEnd"
TASK_END = "SparkListenerTaskEnd"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
DEFAULT_TAG_MARKER = "KYUUBI"
MIB = 1048576

# Narrow read schemas (Spark DDL) of each analysis.
FAILED_JOBS_SCHEMA = (
    "`Event` STRING, `Job ID` BIGINT, "
    "`Job Result` STRUCT<`Result`: STRING, `Exception`: STRUCT<`Message`: STRING>>"
)
STAGE_RUNTIME_SCHEMA = "`Event` STRING, `Stage ID` INT, `Task Metrics` STRUCT<`Executor Run Time`: BIGINT>"
DESERIALIZATION_SCHEMA = (
    "`Event` STRING, `Stage ID` INT, `Stage Attempt ID` INT, `Task Info` STRUCT<`Task ID`: BIGINT>, "
    "`Task Metrics` STRUCT<`Executor Deserialize Time`: BIGINT>"
)
ENVIRONMENT_SCHEMA = "`Event` STRING, `Spark Properties` MAP<STRING, STRING>"
TAGGED_STAGES_SCHEMA = (
    "`Event` STRING, `Stage ID` INT, `Task Metrics` STRUCT<`Executor Run Time`: BIGINT>, "
    "`Spark Properties` MAP<STRING, STRING>"
)
THROUGHPUT_SCHEMA = (
    "`Event` STRING, `Stage ID` INT, `Stage Attempt ID` INT, `Task End Reason` STRUCT<`Reason`: STRING>, "
    "`Task Metrics` STRUCT<`Executor Run Time`: BIGINT, `Input Metrics`: STRUCT<`Bytes Read`: BIGINT>, "
    "`Shuffle Read Metrics`: STRUCT<`Remote Bytes Read`: BIGINT, `Local Bytes Read`: BIGINT>, "
    "`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT>, "
    "`Output Metrics`: STRUCT<`Bytes Written`: BIGINT>>"
)


def field(path: str) -> Column:
    """Column for a dotted listener field path, each part backtick-quoted."""
    return F.col(".".join(f"`{p}`" for p in path.split(".")))


def first_line(text: Column) -> Column:
    """Text up to, not including, its first newline ('' when it starts with one)."""
    return F.substring_index(text, "\n", 1)


def failed_jobs(events: DataFrame, limit: int | None = 10) -> DataFrame:
    """Failed jobs with the first line of their failure message.

    One row per ``JobEnd`` record whose result is ``JobFailed`` (copies of a record
    each give a row). The documented report shows at most ``limit`` rows; they are
    taken in (app_id, job_id) order so the answer is repeatable.
    """
    out = events.filter((F.col("Event") == JOB_END) & (field("Job Result.Result") == "JobFailed")).select(
        "app_id",
        field("Job ID").alias("job_id"),
        first_line(field("Job Result.Exception.Message")).alias("error_message"),
    )
    if limit is not None:
        out = out.orderBy("app_id", "job_id", F.asc_nulls_last("error_message")).limit(limit)
    return out


def stage_runtimes(events: DataFrame) -> DataFrame:
    """Exact p75 and maximum of task run time per (app_id, stage_id), all attempts merged."""
    runtime = field("Task Metrics.Executor Run Time")
    tasks = events.filter((F.col("Event") == TASK_END) & runtime.isNotNull()).select(
        "app_id", field("Stage ID").alias("stage_id"), runtime.alias("runtime"))
    return tasks.groupBy("app_id", "stage_id").agg(
        F.percentile("runtime", F.lit(0.75)).cast("double").alias("p75"),
        F.max("runtime").alias("max_runtime"),
    )


def top_by_max_runtime(stages: DataFrame, limit: int = 100) -> DataFrame:
    return stages.orderBy(F.desc("max_runtime"), "app_id", "stage_id").limit(limit)


def skewed_stages(events: DataFrame, limit: int = 100) -> DataFrame:
    """Stages with the longest task run time, with the exact 75th percentile."""
    return top_by_max_runtime(stage_runtimes(events), limit)


def slow_deserialization(events: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` tasks with the longest executor deserialize time (NULLs last)."""
    tasks = events.filter(F.col("Event") == TASK_END).select(
        "app_id",
        field("Stage ID").alias("stage_id"),
        field("Stage Attempt ID").alias("stage_attempt_id"),
        field("Task Info.Task ID").alias("task_id"),
        field("Task Metrics.Executor Deserialize Time").alias("deserialize_time"),
    )
    return tasks.orderBy(F.desc_nulls_last("deserialize_time"), "app_id", "stage_id",
                         "stage_attempt_id", "task_id").limit(limit)


def tagged_app_ids(events: DataFrame, marker: str = DEFAULT_TAG_MARKER) -> DataFrame:
    """Distinct applications whose ``spark.yarn.tags`` property contains ``marker``."""
    tags = F.col("`Spark Properties`")["spark.yarn.tags"]
    return (events.filter((F.col("Event") == ENVIRONMENT_UPDATE) & tags.contains(marker))
            .select("app_id").distinct())


def tagged_apps(events: DataFrame, marker: str = DEFAULT_TAG_MARKER, limit: int | None = 10) -> DataFrame:
    """Applications tagged with ``marker``; the documented report shows ``limit`` of them."""
    apps = tagged_app_ids(events, marker)
    return apps.orderBy("app_id").limit(limit) if limit is not None else apps


def tagged_skewed_stages(events: DataFrame, marker: str = DEFAULT_TAG_MARKER, limit: int = 100) -> DataFrame:
    """Skewed stages of the applications tagged with ``marker`` (all of them, uncapped).

    The application list is distinct, so a left-semi join equals the inner join of
    the documented query; Spark picks a broadcast at run time only if it is small.
    """
    stages = stage_runtimes(events)
    apps = tagged_app_ids(events, marker)
    return top_by_max_runtime(stages.join(apps, "app_id", "left_semi"), limit)


def stage_throughput(events: DataFrame, min_mib: int = 10240, limit: int = 100) -> DataFrame:
    """Stage attempts ranked by MiB processed per executor second, slowest first.

    Over successful tasks with a run time. Sums skip NULLs; a stage attempt whose any
    byte sum is NULL has NULL ``processed_mib`` and is dropped, as are attempts with
    no run time or less than ``min_mib``. Decimal arithmetic keeps results exact.
    """
    runtime = field("Task Metrics.Executor Run Time")
    tasks = events.filter(
        (F.col("Event") == TASK_END) & (field("Task End Reason.Reason") == "Success") & runtime.isNotNull()
    ).select(
        "app_id",
        field("Stage ID").alias("stage_id"),
        field("Stage Attempt ID").alias("stage_attempt_id"),
        runtime.alias("run_ms"),
        field("Task Metrics.Input Metrics.Bytes Read").alias("input_bytes"),
        (field("Task Metrics.Shuffle Read Metrics.Remote Bytes Read")
         + field("Task Metrics.Shuffle Read Metrics.Local Bytes Read")).alias("shuffle_read_bytes"),
        field("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written").alias("shuffle_write_bytes"),
        field("Task Metrics.Output Metrics.Bytes Written").alias("output_bytes"),
    )
    sums = tasks.groupBy("app_id", "stage_id", "stage_attempt_id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("run_ms").alias("run_ms"),
        F.sum("input_bytes").alias("input_bytes"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
        F.sum("output_bytes").alias("output_bytes"),
    )
    rated = sums.select(
        "app_id", "stage_id", "stage_attempt_id", "task_count",
        F.expr("run_ms / 1000.0").alias("executor_run_seconds"),
        F.expr(f"(input_bytes + shuffle_read_bytes + shuffle_write_bytes + output_bytes) / {MIB}.0")
        .alias("processed_mib"),
    ).filter((F.col("executor_run_seconds") > 0) & (F.col("processed_mib") >= min_mib))
    rated = rated.withColumn("processed_mib_per_sec",
                             F.expr("round(processed_mib / executor_run_seconds, 2)"))
    return rated.orderBy("processed_mib_per_sec", "app_id", "stage_id", "stage_attempt_id").limit(limit)
