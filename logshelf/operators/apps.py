"""Application, job, stage, executor and SQL-execution reports over Spark event logs."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.operators.eventlog import ENVIRONMENT_UPDATE, JOB_END, TASK_END, field

# Ship this module's code with its pandas functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
SQL_EXECUTION_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"

APP_SUMMARY_SCHEMA = (
    "`Event` STRING, `App Name` STRING, `User` STRING, `Timestamp` BIGINT, `Job ID` BIGINT, "
    "`Job Result` STRUCT<`Result`: STRING>, `Stage ID` INT, `Stage Attempt ID` INT, "
    "`Task Info` STRUCT<`Task ID`: BIGINT>, `Task Metrics` STRUCT<`Executor Run Time`: BIGINT>"
)
APP_TIMES_SCHEMA = "`Event` STRING, `App Name` STRING, `Timestamp` BIGINT"
JOB_SCHEMA = (
    "`Event` STRING, `Job ID` BIGINT, `Submission Time` BIGINT, `Completion Time` BIGINT, "
    "`Job Result` STRUCT<`Result`: STRING>, `Stage IDs` ARRAY<INT>"
)
STAGE_INFO_SCHEMA = (
    "`Event` STRING, `Job ID` BIGINT, `Stage IDs` ARRAY<INT>, "
    "`Stage Info` STRUCT<`Stage ID`: INT, `Stage Attempt ID`: INT, `Parent IDs`: ARRAY<INT>, "
    "`Submission Time`: BIGINT, `Completion Time`: BIGINT, `Failure Reason`: STRING>"
)
EXECUTOR_SCHEMA = (
    "`Event` STRING, `Executor ID` STRING, `Timestamp` BIGINT, `Removed Reason` STRING, "
    "`Executor Info` STRUCT<`Host`: STRING, `Total Cores`: INT>"
)
SQL_EXECUTION_SCHEMA = (
    "`Event` STRING, `executionId` BIGINT, `description` STRING, `physicalPlanDescription` STRING, `time` BIGINT"
)
ENVIRONMENT_SCHEMA = "`Event` STRING, `Spark Properties` MAP<STRING, STRING>"


def app_summary(events: DataFrame) -> DataFrame:
    """One row per application: name, user, start and end, job, failure and task counts, run time.

    Repeated records never count twice: jobs are distinct ids and tasks are
    distinct (stage, attempt, task) keys, each task's run time taken once.
    """
    ev = F.col("Event")
    start = ev == APP_START
    ts = F.col("Timestamp")
    failed_end = (ev == JOB_END) & (field("Job Result.Result") == "JobFailed")
    apps = events.groupBy("app_id").agg(
        F.min_by(F.when(start, F.col("`App Name`")), F.when(start, ts)).alias("app_name"),
        F.min_by(F.when(start, F.col("User")), F.when(start, ts)).alias("spark_user"),
        F.timestamp_millis(F.min(F.when(start, ts))).alias("start_time"),
        F.timestamp_millis(F.max(F.when(ev == APP_END, ts))).alias("end_time"),
        F.countDistinct(F.when(ev == JOB_START, field("Job ID"))).alias("jobs"),
        F.countDistinct(F.when(failed_end, field("Job ID"))).alias("failed_jobs"),
    )
    tasks = (events.filter(ev == TASK_END)
             .groupBy("app_id", field("Stage ID").alias("s"), field("Stage Attempt ID").alias("a"),
                      field("Task Info.Task ID").alias("t"))
             .agg(F.first(field("Task Metrics.Executor Run Time"), ignorenulls=True).alias("run_ms"))
             .groupBy("app_id").agg(F.count(F.lit(1)).alias("tasks"), F.sum("run_ms").alias("run_ms")))
    return apps.join(tasks, "app_id", "left").select(
        "app_id", "app_name", "spark_user", "start_time", "end_time", "jobs", "failed_jobs",
        F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("run_ms", F.lit(0)).cast("bigint").alias("run_ms"))


def app_times(events: DataFrame) -> DataFrame:
    """Name, start and end of each application, as in its summary, from its start and end records alone."""
    begun = F.when(F.col("Event") == APP_START, F.col("Timestamp"))
    return events.filter(F.col("Event").isin(APP_START, APP_END)).groupBy("app_id").agg(
        F.min_by("`App Name`", begun).alias("app_name"), F.timestamp_millis(F.min(begun)).alias("start_time"),
        F.timestamp_millis(F.max(F.when(F.col("Event") == APP_END, F.col("Timestamp")))).alias("end_time"))


def job_durations(events: DataFrame) -> DataFrame:
    """One row per job with submission, completion, duration, result and stage count."""
    ev = F.col("Event")
    is_start, is_end = ev == JOB_START, ev == JOB_END
    done = F.when(is_end, F.col("`Completion Time`"))
    n_stages = F.when(is_start & F.col("`Stage IDs`").isNotNull(), F.size(F.col("`Stage IDs`")))
    jobs = events.filter(is_start | is_end).groupBy("app_id", field("Job ID").alias("job_id")).agg(
        F.min(F.when(is_start, F.col("`Submission Time`"))).alias("_sub"),
        F.max(done).alias("_done"),
        F.max_by(F.when(is_end, field("Job Result.Result")), done).alias("result"),
        F.max(n_stages).cast("int").alias("stages"),
    )
    return jobs.select(
        "app_id", "job_id",
        F.timestamp_millis("_sub").alias("submitted_at"),
        F.timestamp_millis("_done").alias("completed_at"),
        (F.col("_done") - F.col("_sub")).alias("duration_ms"),
        "result", "stages")


def stage_retries(events: DataFrame) -> DataFrame:
    """Stages that ran more than one attempt, with failure reasons of failed attempts."""
    ev = F.col("Event")
    info = events.filter(ev.isin(STAGE_SUBMITTED, STAGE_COMPLETED))
    completed = ev == STAGE_COMPLETED
    reason = F.when(completed, field("Stage Info.Failure Reason"))
    stages = info.groupBy("app_id", field("Stage Info.Stage ID").alias("stage_id")).agg(
        F.countDistinct(field("Stage Info.Stage Attempt ID")).cast("int").alias("attempts"),
        F.array_sort(F.collect_set(reason)).alias("failure_reasons"),
        F.timestamp_millis(F.max(field("Stage Info.Completion Time"))).alias("last_completed_at"),
    )
    return stages.filter(F.col("attempts") > 1)


def _critical_path(pdf: pd.DataFrame) -> pd.DataFrame:
    """Longest chain of dependent stages of one job (dynamic programming over its DAG)."""
    first = pdf.iloc[0]
    stages = [int(s) for s in pdf["stage_id"].dropna().unique()]
    members = set(stages)
    dur = {}
    parents = {}
    for row in pdf.itertuples(index=False):
        if pd.isna(row.stage_id):
            continue
        s = int(row.stage_id)
        dur[s] = int(row.duration_ms) if not pd.isna(row.duration_ms) else 0
        ps = row.parent_ids if row.parent_ids is not None else []
        parents[s] = [int(p) for p in ps if p is not None and int(p) in members and int(p) != s]
    depth: dict[int, int] = {}
    cost: dict[int, int] = {}
    for s in stages:
        stack = [(s, False)]
        visiting = set()
        while stack:
            node, expanded = stack.pop()
            if node in depth:
                continue
            if expanded:
                ps = [p for p in parents.get(node, []) if p in depth]
                depth[node] = 1 + max((depth[p] for p in ps), default=0)
                cost[node] = dur.get(node, 0) + max([0] + [cost[p] for p in ps])
                visiting.discard(node)
                continue
            visiting.add(node)
            stack.append((node, True))
            for p in parents.get(node, []):
                if p not in depth and p not in visiting:
                    stack.append((p, False))
    return pd.DataFrame({
        "app_id": [first["app_id"]], "job_id": [first["job_id"]],
        "depth": [max(depth.values(), default=0)], "critical_ms": [max(cost.values(), default=0)],
    })


def stage_critical_path(events: DataFrame) -> DataFrame:
    """Per job, the longest chain of dependent stages and its total duration.

    Stage durations are aggregated by Spark; each job's stage DAG (its stage list,
    never a whole application) is then solved in one grouped pandas task.
    """
    ev = F.col("Event")
    jobs = (events.filter(ev == JOB_START)
            .groupBy("app_id", field("Job ID").alias("job_id"))
            .agg(F.array_distinct(F.flatten(F.collect_set(F.coalesce(F.col("`Stage IDs`"),
                                                                      F.array().cast("array<int>"))))).alias("stages")))
    done = events.filter(ev == STAGE_COMPLETED)
    stage = done.groupBy("app_id", field("Stage Info.Stage ID").alias("stage_id")).agg(
        (F.max(field("Stage Info.Completion Time")) - F.min(field("Stage Info.Submission Time"))).alias("duration_ms"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce(field("Stage Info.Parent IDs"),
                                                             F.array().cast("array<int>"))))).alias("parent_ids"),
    )
    members = jobs.select("app_id", "job_id", F.explode_outer("stages").alias("stage_id"))
    rows = members.join(stage, ["app_id", "stage_id"], "left")
    return rows.groupBy("app_id", "job_id").applyInPandas(
        _critical_path, "app_id string, job_id bigint, depth int, critical_ms bigint")


def executor_lifetimes(events: DataFrame) -> DataFrame:
    """One row per executor: host and cores when added, add and removal times, reason."""
    ev = F.col("Event")
    key = ["app_id", F.col("`Executor ID`").alias("executor_id")]
    added = events.filter(ev == EXECUTOR_ADDED).groupBy(*key).agg(
        F.min_by(F.struct(field("Executor Info.Host").alias("host"),
                          field("Executor Info.Total Cores").alias("cores")), F.col("Timestamp")).alias("_first"),
        F.timestamp_millis(F.min("Timestamp")).alias("added_at"),
    )
    removed = events.filter(ev == EXECUTOR_REMOVED).groupBy(*key).agg(
        F.timestamp_millis(F.max("Timestamp")).alias("removed_at"),
        F.max_by(F.col("`Removed Reason`"), F.col("Timestamp")).alias("removed_reason"),
    )
    return added.join(removed, ["app_id", "executor_id"], "left").select(
        "app_id", "executor_id", F.col("_first.host").alias("host"), F.col("_first.cores").cast("int").alias("cores"),
        "added_at", "removed_at", "removed_reason")


def sql_plan_profile(events: DataFrame) -> DataFrame:
    """SQL executions by plan size (lines) and number of shuffle exchanges."""
    runs = events.filter(F.col("Event") == SQL_EXECUTION_START).groupBy(
        "app_id", F.col("executionId").alias("execution_id")).agg(
        F.first("description", ignorenulls=True).alias("description"),
        F.first("physicalPlanDescription", ignorenulls=True).alias("plan"),
        F.min("time").alias("time"),
    )
    return runs.select(
        "app_id", "execution_id", "description",
        F.timestamp_millis("time").alias("started_at"),
        F.size(F.split("plan", "\n")).cast("int").alias("plan_lines"),
        F.regexp_count("plan", F.lit(r"\bExchange\b")).cast("int").alias("exchanges"),
    ).withColumn("plan_lines", F.when(F.col("plan_lines") >= 0, F.col("plan_lines")))


def memory_mib(text: Column) -> Column:
    """A JVM memory setting (number with optional k, m, g or t; none means MiB) in MiB."""
    m = F.regexp_extract(text, r"^(\d+)([kKmMgGtT]?)$", 1)
    unit = F.lower(F.regexp_extract(text, r"^(\d+)([kKmMgGtT]?)$", 2))
    n = F.when(m != "", m.cast("decimal(38,0)"))
    mib = (F.when(unit == "k", F.floor(n / 1024)).when(unit == "g", n * 1024)
           .when(unit == "t", n * 1024 * 1024).otherwise(n))
    return mib.cast("bigint")


def latest_environment(events: DataFrame) -> DataFrame:
    """Per application, the properties of its environment record from the latest file.

    Within a file the last record wins; ``file_modified_at``, ``source_path``,
    ``split_start`` and ``scan_order`` (lineage columns of the read) order them.
    """
    env = events.filter(F.col("Event") == ENVIRONMENT_UPDATE)
    order = F.struct("file_modified_at", "source_path", "split_start", "scan_order")
    return env.groupBy("app_id").agg(F.max_by(F.col("`Spark Properties`"), order).alias("props"))


def app_config_profile(events: DataFrame) -> DataFrame:
    """Key Spark settings per application, with executor memory in MiB."""
    props = F.col("props")
    return latest_environment(events).select(
        "app_id",
        memory_mib(props["spark.executor.memory"]).alias("executor_memory_mib"),
        F.expr("try_cast(props['spark.executor.cores'] AS INT)").alias("executor_cores"),
        props["spark.yarn.queue"].alias("queue"),
        (F.lower(props["spark.dynamicAllocation.enabled"]) == "true").alias("dynamic_allocation"),
        F.expr("try_cast(props['spark.sql.shuffle.partitions'] AS INT)").alias("shuffle_partitions"),
    )


def yarn_tag_counts(events: DataFrame) -> DataFrame:
    """Applications per YARN tag; ``name=value`` tokens count as their name."""
    tags = F.col("`Spark Properties`")["spark.yarn.tags"]
    tokens = (events.filter((F.col("Event") == ENVIRONMENT_UPDATE) & tags.isNotNull())
              .select("app_id", F.explode(F.split(tags, ",")).alias("token")))
    names = tokens.select("app_id", F.substring_index(F.trim(F.col("token")), "=", 1).alias("tag"))
    return names.filter(F.col("tag") != "").groupBy("tag").agg(F.countDistinct("app_id").alias("apps"))
