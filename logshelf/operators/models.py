"""Learned reports over Spark event logs, trained and applied with Spark ML.

Features are built with ordinary aggregates and joins; the models are Spark ML
estimators, which train with distributed passes over the data. Rows are split into
training and held-out sets by a hash of the application id, so no application
contributes to both sides and the split is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.llm.scratch import Scratch
from logshelf.operators.eventlog import ENVIRONMENT_UPDATE, JOB_END, TASK_END, field

JOB_START = "SparkListenerJobStart"
STAGE_COMPLETED = "SparkListenerStageCompleted"
JOB_EVENTS = [JOB_START, JOB_END, TASK_END, ENVIRONMENT_UPDATE]
STAGE_EVENTS = [STAGE_COMPLETED, TASK_END, ENVIRONMENT_UPDATE]

FEATURE_SCHEMA = (
    "`Event` STRING, `Job ID` BIGINT, `Stage IDs` ARRAY<INT>, `Submission Time` BIGINT, "
    "`Completion Time` BIGINT, `Job Result` STRUCT<`Result`: STRING>, "
    "`Stage ID` INT, `Stage Attempt ID` INT, `Task Info` STRUCT<`Task ID`: BIGINT>, "
    "`Task End Reason` STRUCT<`Reason`: STRING>, "
    "`Task Metrics` STRUCT<`Executor Run Time`: BIGINT, `JVM GC Time`: BIGINT, "
    "`Disk Bytes Spilled`: BIGINT, `Input Metrics`: STRUCT<`Bytes Read`: BIGINT>, "
    "`Shuffle Read Metrics`: STRUCT<`Remote Bytes Read`: BIGINT, `Local Bytes Read`: BIGINT>, "
    "`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT>>, "
    "`Stage Info` STRUCT<`Stage ID`: INT, `Stage Attempt ID`: INT, `Number of Tasks`: INT, "
    "`Submission Time`: BIGINT, `Completion Time`: BIGINT>, "
    "`Spark Properties` MAP<STRING, STRING>"
)
HELD_OUT_SHARE = 0.25


def held_out(app_id: Column, share: float = HELD_OUT_SHARE, seed: int = 7) -> Column:
    """True for applications in the held-out set (a seeded hash of the id)."""
    buckets = 1 << 20
    return F.pmod(F.xxhash64(F.lit(seed), app_id), F.lit(buckets)) < F.lit(int(share * buckets))


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def stage_task_features(events: DataFrame) -> DataFrame:
    """Per (app_id, stage_id, stage_attempt_id): tasks, failures and summed task metrics."""
    tasks = events.filter(F.col("Event") == TASK_END).groupBy(
        "app_id", field("Stage ID").alias("stage_id"), field("Stage Attempt ID").alias("stage_attempt_id"),
        field("Task Info.Task ID").alias("task_id")).agg(
        F.max((field("Task End Reason.Reason") != "Success").cast("int")).alias("failed"),
        F.max(field("Task Metrics.Executor Run Time")).alias("run_ms"),
        F.max(field("Task Metrics.JVM GC Time")).alias("gc_ms"),
        F.max(field("Task Metrics.Disk Bytes Spilled")).alias("spill"),
        F.max(field("Task Metrics.Input Metrics.Bytes Read")).alias("input"),
        F.max(field("Task Metrics.Shuffle Read Metrics.Remote Bytes Read")
              + field("Task Metrics.Shuffle Read Metrics.Local Bytes Read")).alias("shuffle_read"),
        F.max(field("Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written")).alias("shuffle_write"))
    return tasks.groupBy("app_id", "stage_id", "stage_attempt_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_tasks"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("run_ms", "gc_ms", "spill", "input",
                                                            "shuffle_read", "shuffle_write")])


def app_settings(events: DataFrame) -> DataFrame:
    """Executor memory (MiB), cores and dynamic allocation per application."""
    from logshelf.operators.apps import memory_mib
    props = events.filter(F.col("Event") == "SparkListenerEnvironmentUpdate").groupBy("app_id").agg(
        F.max_by(F.col("`Spark Properties`"), F.col("dt")).alias("p"))
    return props.select(
        "app_id",
        F.coalesce(memory_mib(F.col("p")["spark.executor.memory"]).cast("double"), F.lit(0.0)).alias("memory_mib"),
        F.coalesce(F.expr("try_cast(p['spark.executor.cores'] AS DOUBLE)"), F.lit(0.0)).alias("cores"),
        (F.lower(F.col("p")["spark.dynamicAllocation.enabled"]) == "true").cast("double").alias("dynamic"))


def job_features(events: DataFrame) -> DataFrame:
    """One row per finished job: its label (failed or not) and stage, task and setting features."""
    ev = F.col("Event")
    starts = events.filter(ev == JOB_START).groupBy("app_id", field("Job ID").alias("job_id")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.coalesce(F.col("`Stage IDs`"), F.array().cast("array<int>")))))
        .alias("stages"))
    ends = events.filter(ev == JOB_END).groupBy("app_id", field("Job ID").alias("job_id")).agg(
        F.max((field("Job Result.Result") == "JobFailed").cast("double")).alias("label"))
    members = starts.select("app_id", "job_id", F.explode_outer("stages").alias("stage_id"))
    per_stage = stage_task_features(events).groupBy("app_id", "stage_id").agg(
        *[F.sum(c).alias(c) for c in ("tasks", "failed_tasks", "run_ms", "gc_ms", "spill", "input",
                                      "shuffle_read", "shuffle_write")],
        F.countDistinct("stage_attempt_id").alias("attempts"))
    sums = members.join(per_stage, ["app_id", "stage_id"], "left").groupBy("app_id", "job_id").agg(
        F.count("stage_id").alias("stage_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tasks", "failed_tasks", "run_ms", "gc_ms", "spill",
                                                            "input", "shuffle_read", "shuffle_write", "attempts")])
    jobs = ends.join(sums, ["app_id", "job_id"], "left").join(app_settings(events), "app_id", "left")
    return jobs.select(
        "app_id", "job_id", "label",
        F.coalesce(F.col("stage_count"), F.lit(0)).cast("double").alias("f_stages"),
        _log1p(F.col("tasks")).alias("f_tasks"), _log1p(F.col("failed_tasks")).alias("f_failed_tasks"),
        (F.coalesce(F.col("attempts"), F.lit(0)) - F.coalesce(F.col("stage_count"), F.lit(0))).cast("double")
        .alias("f_retries"),
        _log1p(F.col("run_ms")).alias("f_run"), _log1p(F.col("gc_ms")).alias("f_gc"),
        _log1p(F.col("spill")).alias("f_spill"), _log1p(F.col("input")).alias("f_input"),
        _log1p(F.col("shuffle_read")).alias("f_shuffle_read"), _log1p(F.col("shuffle_write")).alias("f_shuffle_write"),
        _log1p(F.col("memory_mib")).alias("f_memory"), F.coalesce(F.col("cores"), F.lit(0.0)).alias("f_cores"),
        F.coalesce(F.col("dynamic"), F.lit(0.0)).alias("f_dynamic"))


def _written(events: DataFrame, names: list[str], features, name: str) -> DataFrame:
    """The rows that ``features`` makes of the named events, as a table.

    Training reads them many times, and their parts read the events several times, so the logs are parsed once, here.
    """
    scratch = Scratch(events.sparkSession)
    parsed = scratch.save(events.filter(F.col("Event").isin(names)), f"{name}-events")
    table = scratch.save(features(parsed).withColumn("held_out", held_out(F.col("app_id"))), name)
    scratch.drop(parsed)
    return table


def _features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def job_failure_classifier(events: DataFrame) -> DataFrame:
    """Predicted failure probability of every finished job, from a model trained on other applications.

    A standardised logistic regression is fitted on the training applications' jobs and
    applied to all jobs; ``held_out`` marks the jobs of applications it never saw. Without both failed and
    successful jobs to train on there is no model, and ``probability`` and ``predicted`` are null.
    """
    jobs = _written(events, JOB_EVENTS, job_features, "job-features")
    cols = _features(jobs)
    train = jobs.filter(~F.col("held_out"))
    if train.agg(F.countDistinct("label")).first()[0] < 2:
        return jobs.select("app_id", "job_id", F.col("label").cast("int").alias("failed"),
                           F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("predicted"),
                           "held_out")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    scored = pipeline.fit(train).transform(jobs)
    return scored.select("app_id", "job_id", F.col("label").cast("int").alias("failed"),
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("predicted"), "held_out")


def stage_features(events: DataFrame) -> DataFrame:
    """One row per completed stage attempt: its duration and task, byte and setting features."""
    done = events.filter(F.col("Event") == STAGE_COMPLETED).groupBy(
        "app_id", field("Stage Info.Stage ID").alias("stage_id"),
        field("Stage Info.Stage Attempt ID").alias("stage_attempt_id")).agg(
        F.max(field("Stage Info.Number of Tasks")).alias("declared_tasks"),
        (F.max(field("Stage Info.Completion Time")) - F.min(field("Stage Info.Submission Time"))).alias("duration_ms"))
    stages = (done.filter(F.col("duration_ms").isNotNull() & (F.col("duration_ms") >= 0))
              .join(stage_task_features(events), ["app_id", "stage_id", "stage_attempt_id"], "left")
              .join(app_settings(events), "app_id", "left"))
    return stages.select(
        "app_id", "stage_id", "stage_attempt_id", "duration_ms",
        _log1p(F.col("duration_ms")).alias("label"),
        _log1p(F.coalesce(F.col("tasks"), F.col("declared_tasks"))).alias("f_tasks"),
        _log1p(F.col("input")).alias("f_input"), _log1p(F.col("shuffle_read")).alias("f_shuffle_read"),
        _log1p(F.col("shuffle_write")).alias("f_shuffle_write"),
        _log1p(F.col("memory_mib")).alias("f_memory"), F.coalesce(F.col("cores"), F.lit(0.0)).alias("f_cores"),
        F.coalesce(F.col("dynamic"), F.lit(0.0)).alias("f_dynamic"))


def stage_duration_forecast(events: DataFrame) -> DataFrame:
    """Predicted duration of every completed stage attempt, from a model trained on other applications.

    A linear model of log duration on log task count, log bytes and application
    settings; ``held_out`` marks stage attempts of applications it never saw. With fewer than two stage attempts to
    train on there is no model, and ``predicted_ms`` is null.
    """
    stages = _written(events, STAGE_EVENTS, stage_features, "stage-features")
    train = stages.filter(~F.col("held_out"))
    if train.limit(2).count() < 2:
        return stages.select("app_id", "stage_id", "stage_attempt_id", "duration_ms",
                             F.lit(None).cast("bigint").alias("predicted_ms"), "held_out")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_features(stages), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    scored = pipeline.fit(train).transform(stages)
    return scored.select("app_id", "stage_id", "stage_attempt_id", "duration_ms",
                         F.round(F.expm1(F.col("prediction"))).cast("bigint").alias("predicted_ms"), "held_out")
