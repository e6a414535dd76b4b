"""Task-level reports over Spark ``TaskEnd`` records.

Event logs repeat records (compaction files, double delivery), so most reports first
collapse records to one row per task, keyed by (app_id, stage_id, stage_attempt_id,
task_id). That is one hash shuffle on a key that spreads even a hot application's
tasks evenly; every later aggregate combines map-side before shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.operators.eventlog import TASK_END, field

TASK_KEY = ["app_id", "stage_id", "stage_attempt_id", "task_id"]

# Read schema covering every field the task reports use.
TASK_SCHEMA = (
    "`Event` STRING, `Stage ID` INT, `Stage Attempt ID` INT, "
    "`Task End Reason` STRUCT<`Reason`: STRING, `Class Name`: STRING>, "
    "`Task Info` STRUCT<`Task ID`: BIGINT, `Executor ID`: STRING, `Host`: STRING, "
    "`Launch Time`: BIGINT, `Finish Time`: BIGINT, `Locality`: STRING>, "
    "`Task Metrics` STRUCT<`Executor Run Time`: BIGINT, `Executor Deserialize Time`: BIGINT, "
    "`JVM GC Time`: BIGINT, `Memory Bytes Spilled`: BIGINT, `Disk Bytes Spilled`: BIGINT, "
    "`Input Metrics`: STRUCT<`Bytes Read`: BIGINT>, "
    "`Shuffle Read Metrics`: STRUCT<`Remote Bytes Read`: BIGINT, `Local Bytes Read`: BIGINT, "
    "`Fetch Wait Time`: BIGINT>, "
    "`Shuffle Write Metrics`: STRUCT<`Shuffle Bytes Written`: BIGINT>, "
    "`Output Metrics`: STRUCT<`Bytes Written`: BIGINT>>"
)

TASK_COLUMNS = [
    "stage_id", "stage_attempt_id", "task_id", "executor_id", "host", "launch_time", "finish_time",
    "reason", "class_name", "locality", "run_ms", "deserialize_ms", "gc_ms", "input_bytes",
    "remote_read_bytes", "local_read_bytes", "fetch_wait_ms", "shuffle_read_bytes",
    "shuffle_write_bytes", "output_bytes", "memory_spilled_bytes", "disk_spilled_bytes",
]


def task_records(events: DataFrame) -> DataFrame:
    """One flat, typed row per ``TaskEnd`` record (copies kept), plus app_id and dt.

    Any lineage columns of the read (``file_modified_at``, ``split_start``,
    ``scan_order``) are carried along.
    """
    m = "Task Metrics."
    cols = [
        field("Stage ID").alias("stage_id"),
        field("Stage Attempt ID").alias("stage_attempt_id"),
        field("Task Info.Task ID").alias("task_id"),
        field("Task Info.Executor ID").alias("executor_id"),
        field("Task Info.Host").alias("host"),
        field("Task Info.Launch Time").alias("launch_time"),
        field("Task Info.Finish Time").alias("finish_time"),
        field("Task End Reason.Reason").alias("reason"),
        field("Task End Reason.Class Name").alias("class_name"),
        field("Task Info.Locality").alias("locality"),
        field(m + "Executor Run Time").alias("run_ms"),
        field(m + "Executor Deserialize Time").alias("deserialize_ms"),
        field(m + "JVM GC Time").alias("gc_ms"),
        field(m + "Input Metrics.Bytes Read").alias("input_bytes"),
        field(m + "Shuffle Read Metrics.Remote Bytes Read").alias("remote_read_bytes"),
        field(m + "Shuffle Read Metrics.Local Bytes Read").alias("local_read_bytes"),
        field(m + "Shuffle Read Metrics.Fetch Wait Time").alias("fetch_wait_ms"),
        (field(m + "Shuffle Read Metrics.Remote Bytes Read")
         + field(m + "Shuffle Read Metrics.Local Bytes Read")).alias("shuffle_read_bytes"),
        field(m + "Shuffle Write Metrics.Shuffle Bytes Written").alias("shuffle_write_bytes"),
        field(m + "Output Metrics.Bytes Written").alias("output_bytes"),
        field(m + "Memory Bytes Spilled").alias("memory_spilled_bytes"),
        field(m + "Disk Bytes Spilled").alias("disk_spilled_bytes"),
    ]
    lineage = [c for c in ("file_modified_at", "source_path", "split_start", "scan_order") if c in events.columns]
    return events.filter(F.col("Event") == TASK_END).select("app_id", "dt", *cols, *lineage)


def distinct_tasks(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per task key; the copy from the latest-modified file wins.

    Copies normally agree; when they differ, the latest file (then the latest
    position in it) decides. Needs the lineage columns when copies may differ.
    ``columns`` names those wanted beside the key; by default all are carried along.
    """
    value_cols = columns or [c for c in TASK_COLUMNS if c not in ("stage_id", "stage_attempt_id", "task_id")] + ["dt"]
    order_cols = [c for c in ("file_modified_at", "source_path", "split_start", "scan_order") if c in records.columns]
    order = F.struct(*order_cols) if order_cols else F.lit(0)
    latest = F.max_by(F.struct(*value_cols), order).alias("_t")
    return records.groupBy(*TASK_KEY).agg(latest).select(*TASK_KEY, "_t.*")


def task_failure_reasons(tasks: DataFrame) -> DataFrame:
    """Unsuccessful tasks per (app_id, reason); the top exception class of ExceptionFailure."""
    failed = tasks.filter(F.col("reason").isNull() | (F.col("reason") != "Success"))
    by_class = failed.groupBy("app_id", "reason", "class_name").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("class_name").isNotNull() & (F.col("reason") == "ExceptionFailure")
    return by_class.groupBy("app_id", "reason").agg(
        F.sum("n").alias("tasks"),
        F.min_by(F.when(named, F.col("class_name")), F.when(named, F.struct(-F.col("n"), F.col("class_name"))))
        .alias("top_class"),
    )


def executor_hotspots(tasks: DataFrame) -> DataFrame:
    """Worker hosts ranked by total task run time (dense rank, 1 = most).

    The ranking window runs over the per-host aggregate, whose size is the number of
    hosts in the cluster, not the number of tasks.
    """
    failed = F.col("reason").isNull() | (F.col("reason") != "Success")
    hosts = tasks.groupBy("host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.coalesce(F.sum("run_ms"), F.lit(0)).cast("bigint").alias("run_ms"),
        F.countDistinct("app_id").alias("apps"),
    )
    return hosts.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("run_ms"))).cast("int"))


def _stage_attempts(tasks: DataFrame, *aggs: Column) -> DataFrame:
    return tasks.groupBy("app_id", "stage_id", "stage_attempt_id").agg(*aggs)


def _sum0(col: str, alias: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias(alias)


def spill_heavy_stages(tasks: DataFrame, limit: int = 100) -> DataFrame:
    """Stage attempts that spilled the most to disk."""
    stages = _stage_attempts(tasks, F.count(F.lit(1)).alias("tasks"),
                             _sum0("memory_spilled_bytes", "memory_spilled"),
                             _sum0("disk_spilled_bytes", "disk_spilled"))
    return (stages.filter(F.col("disk_spilled") > 0)
            .orderBy(F.desc("disk_spilled"), "app_id", "stage_id", "stage_attempt_id").limit(limit))


def gc_pressure_stages(tasks: DataFrame, min_run_ms: int = 60000, min_share: float = 0.1,
                       limit: int = 100) -> DataFrame:
    """Stage attempts whose tasks spent a large share of run time in garbage collection."""
    stages = _stage_attempts(tasks, _sum0("run_ms", "run_ms"), _sum0("gc_ms", "gc_ms"))
    share = F.col("gc_ms").cast("double") / F.col("run_ms").cast("double")
    stages = stages.withColumn("gc_share", F.when(F.col("run_ms") > 0, share))
    return (stages.filter((F.col("run_ms") >= min_run_ms) & (F.col("gc_share") >= min_share))
            .orderBy(F.desc("gc_share"), "app_id", "stage_id", "stage_attempt_id").limit(limit))


def shuffle_heavy_stages(tasks: DataFrame, limit: int = 100) -> DataFrame:
    """Stage attempts that read and wrote the most shuffle data."""
    stages = _stage_attempts(tasks, _sum0("remote_read_bytes", "remote_read"),
                             _sum0("local_read_bytes", "local_read"),
                             _sum0("shuffle_write_bytes", "written"),
                             _sum0("fetch_wait_ms", "fetch_wait_ms"))
    stages = stages.withColumn("total", F.col("remote_read") + F.col("local_read") + F.col("written"))
    return stages.orderBy(F.desc("total"), "app_id", "stage_id", "stage_attempt_id").limit(limit)


def task_locality_mix(tasks: DataFrame) -> DataFrame:
    """Share of each locality level among a stage's tasks, attempts merged."""
    mix = tasks.groupBy("app_id", "stage_id", "locality").agg(F.count(F.lit(1)).alias("tasks"))
    total = F.sum("tasks").over(Window.partitionBy("app_id", "stage_id"))
    return mix.withColumn("share", F.col("tasks").cast("double") / total.cast("double"))


def ingest_table(tasks: DataFrame) -> DataFrame:
    """The typed task table: one row per task, times as timestamps."""
    return tasks.select(
        "app_id", "dt", "stage_id", "stage_attempt_id", "task_id", "executor_id", "host",
        F.timestamp_millis("launch_time").alias("launch_time"),
        F.timestamp_millis("finish_time").alias("finish_time"),
        "reason", "run_ms", "deserialize_ms", "gc_ms", "input_bytes", "shuffle_read_bytes",
        "shuffle_write_bytes", "output_bytes", "disk_spilled_bytes",
    )


def approx_runtime_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of task run time per application (copies count).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot application needs no more memory than any other.
    """
    rt = records.filter(F.col("run_ms").isNotNull())
    q = F.percentile_approx("run_ms", [0.5, 0.9, 0.99], accuracy)
    return rt.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "app_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_hosts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts and (app_id, executor) pairs running tasks, per dt."""
    executor = F.when(F.col("executor_id").isNotNull(), F.struct("app_id", "executor_id"))
    return records.groupBy("dt").agg(
        F.approx_count_distinct("host", rsd).alias("hosts"),
        F.approx_count_distinct(executor, rsd).alias("executors"),
    )


def heavy_hitter_exceptions(records: DataFrame, limit: int = 10) -> DataFrame:
    """Most frequent exception classes behind failed tasks (copies count).

    Counts are exact: a hash aggregate with map-side combine needs one partial count
    per class and task, however skewed the classes are.
    """
    failures = records.filter((F.col("reason") == "ExceptionFailure") & F.col("class_name").isNotNull())
    counts = failures.groupBy(F.col("class_name").alias("class")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.desc("occurrences"), "class").limit(limit)


def sample_tasks(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample: a row is kept when a seeded hash of its key falls low.

    The decision depends only on the task key and the seed, not on partitioning or row
    order, so reruns and re-executed tasks keep exactly the same rows.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *TASK_KEY), F.lit(buckets))
    return table.filter(h < F.lit(int(fraction * buckets)))


def task_stragglers(table: DataFrame, min_tasks: int = 10, factor: float = 5.0,
                    floor_ms: int = 1000) -> DataFrame:
    """Tasks whose run time exceeds median + factor * max(MAD, floor) of their stage attempt.

    Medians are exact aggregates per stage attempt joined back by key, so a large stage
    is aggregated in parallel rather than gathered into one window partition.
    """
    keys = ["app_id", "stage_id", "stage_attempt_id"]
    timed = table.filter(F.col("run_ms").isNotNull()).select(*TASK_KEY, "run_ms")
    med = (timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.median("run_ms").alias("med"))
           .filter(F.col("n") >= min_tasks).drop("n"))
    dev = timed.join(med, keys).withColumn("dev", F.abs(F.col("run_ms") - F.col("med")))
    mad = dev.groupBy(*keys).agg(F.median("dev").alias("mad"))
    scored = dev.join(mad, keys)
    limit = F.col("med") + F.lit(factor) * F.greatest(F.col("mad"), F.lit(float(floor_ms)))
    return scored.filter(F.col("run_ms") > limit).select(
        *TASK_KEY, "run_ms", F.col("med").cast("double").alias("med"),
        F.when(F.col("med") != 0, F.col("run_ms") / F.col("med")).cast("double").alias("ratio"))


DAILY_SCHEMA = (
    "`Event` STRING, `Job ID` BIGINT, `Stage ID` INT, `Stage Attempt ID` INT, "
    "`Task Info` STRUCT<`Task ID`: BIGINT>, `Task End Reason` STRUCT<`Reason`: STRING>"
)


def daily_activity(events: DataFrame) -> DataFrame:
    """Applications, jobs, tasks and failed tasks per partition date.

    Distinct counts are per date, so a task copied into a file of another day counts
    on both days.
    """
    is_job = F.col("Event") == "SparkListenerJobEnd"
    is_task = F.col("Event") == TASK_END
    failed = is_task & (field("Task End Reason.Reason").isNull() | (field("Task End Reason.Reason") != "Success"))
    task_key = [field("Stage ID"), field("Stage Attempt ID"), field("Task Info.Task ID")]
    return events.groupBy("dt").agg(
        F.countDistinct("app_id").alias("apps"),
        F.countDistinct(F.when(is_job, F.col("app_id")), F.when(is_job, field("Job ID"))).alias("jobs"),
        F.countDistinct(*[F.when(is_task, c) for c in [F.col("app_id")] + task_key]).alias("tasks"),
        F.countDistinct(*[F.when(failed, c) for c in [F.col("app_id")] + task_key]).alias("failed_tasks"),
    )


def hourly_runtime(records: DataFrame) -> DataFrame:
    """Task count and run time per application and UTC hour of the task's finish time.

    The hour is cut from epoch milliseconds, so it is a UTC hour whatever the
    session time zone.
    """
    window = F.timestamp_millis(F.col("finish_time") - F.pmod(F.col("finish_time"), F.lit(3600000)))
    return records.groupBy("app_id", window.alias("window_start")).agg(
        F.count(F.lit(1)).alias("tasks"), F.coalesce(F.sum("run_ms"), F.lit(0)).cast("bigint").alias("run_ms"))
