"""Reports over a directory of Spark event logs, from the directory path to the answer.

Each function reads the event-log directory at ``root`` as a JSON log table with the
narrow schema its analysis needs (so Spark parses only those fields) and applies the
analysis. ``zone`` is the partition time zone (None: the session zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.operators import apps as AP
from logshelf.operators import capacity as CP
from logshelf.operators import comparisons as CM
from logshelf.operators import eventlog as E
from logshelf.operators import failures as FL
from logshelf.operators import models as MD
from logshelf.operators import records as R
from logshelf.operators import tasks as TK
from logshelf.operators import usage as US
from logshelf.sources import health, versions
from logshelf.sources.table import LogTable


def event_table(spark: SparkSession, root: str, schema: str = "`Event` STRING", zone: str | None = None,
                options: dict | None = None) -> LogTable:
    """The Spark event-log directory at ``root`` as a JSON log table."""
    return LogTable.create(spark, root, "json", schema, False, zone, options)


def read_events(spark: SparkSession, root: str, schema: str = "`Event` STRING", zone: str | None = None,
                **read_options) -> DataFrame:
    """Event records with the declared schema, then dt, hour and app_id."""
    return event_table(spark, root, schema, zone).read(**read_options)


def failed_jobs(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return E.failed_jobs(read_events(spark, root, E.FAILED_JOBS_SCHEMA, zone, containing=[E.JOB_END]))


def skewed_stages(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return E.skewed_stages(read_events(spark, root, E.STAGE_RUNTIME_SCHEMA, zone, containing=[E.TASK_END]))


def skewed_stages_for_hour(spark: SparkSession, root: str, dt: str, hour: str, zone: str | None = None) -> DataFrame:
    """Skewed stages over the files of one date and hour; other files are not read."""
    events = read_events(spark, root, E.STAGE_RUNTIME_SCHEMA, zone, containing=[E.TASK_END])
    return E.skewed_stages(events.filter((F.col("dt") == dt) & (F.col("hour") == hour)))


def slow_deserialization(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return E.slow_deserialization(read_events(spark, root, E.DESERIALIZATION_SCHEMA, zone, containing=[E.TASK_END]))


def tagged_apps(spark: SparkSession, root: str, marker: str = E.DEFAULT_TAG_MARKER,
                zone: str | None = None) -> DataFrame:
    return E.tagged_apps(read_events(spark, root, E.ENVIRONMENT_SCHEMA, zone,
                                     containing=[E.ENVIRONMENT_UPDATE]), marker)


def tagged_skewed_stages(spark: SparkSession, root: str, marker: str = E.DEFAULT_TAG_MARKER,
                         zone: str | None = None) -> DataFrame:
    return E.tagged_skewed_stages(read_events(spark, root, E.TAGGED_STAGES_SCHEMA, zone,
                                              containing=[E.TASK_END, E.ENVIRONMENT_UPDATE]), marker)


def stage_throughput(spark: SparkSession, root: str, min_mib: int = 10240, zone: str | None = None) -> DataFrame:
    return E.stage_throughput(read_events(spark, root, E.THROUGHPUT_SCHEMA, zone, containing=[E.TASK_END]), min_mib)


# ---------------------------------------------------------------- task reports
def task_records(spark: SparkSession, root: str, zone: str | None = None, lineage: bool = False) -> DataFrame:
    """Flat TaskEnd records (copies kept) of the event logs at ``root``."""
    return TK.task_records(read_events(spark, root, TK.TASK_SCHEMA, zone, containing=[E.TASK_END], lineage=lineage))


def distinct_tasks(spark: SparkSession, root: str, zone: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per task, the copy from the latest-modified file winning, with its key and the wanted columns."""
    return TK.distinct_tasks(task_records(spark, root, zone, lineage=True), columns)


def task_table(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """The typed task table (one row per task) of the event logs at ``root``."""
    return TK.ingest_table(distinct_tasks(spark, root, zone))


def write_task_table(spark: SparkSession, root: str, target: str, zone: str | None = None) -> DataFrame:
    """Write the task table as the next version under ``target``, partitioned by dt and app_id.

    Each run adds a complete new version and the table is the latest one, so re-running
    replaces the rows instead of duplicating them, and nothing already there is deleted.
    """
    # A rebalance keeps partitions together but lets Spark split those of a large application.
    table = task_table(spark, root, zone).hint("rebalance", F.col("dt"), F.col("app_id"))
    return read_task_table(spark, versions.write(table, target, ["dt", "app_id"]))


TASK_TABLE_SCHEMA = (
    "stage_id INT, stage_attempt_id INT, task_id BIGINT, executor_id STRING, host STRING, "
    "launch_time TIMESTAMP, finish_time TIMESTAMP, reason STRING, run_ms BIGINT, deserialize_ms BIGINT, "
    "gc_ms BIGINT, input_bytes BIGINT, shuffle_read_bytes BIGINT, shuffle_write_bytes BIGINT, "
    "output_bytes BIGINT, disk_spilled_bytes BIGINT, dt STRING, app_id STRING"
)


def read_task_table(spark: SparkSession, target: str) -> DataFrame:
    """The task table at ``target`` (a table folder, read at its latest version, or one
    version's folder); dt and app_id stay strings (no partition type guessing).

    The data files are named through a glob: Spark's directory listing skips folders
    whose names end in ``._COPYING_``, which an ``app_id=`` folder may do.
    """
    cols = ["app_id", "dt", "stage_id", "stage_attempt_id", "task_id", "executor_id", "host", "launch_time",
            "finish_time", "reason", "run_ms", "deserialize_ms", "gc_ms", "input_bytes", "shuffle_read_bytes",
            "shuffle_write_bytes", "output_bytes", "disk_spilled_bytes"]
    target = versions.latest(spark, target) or target
    files = target.rstrip("/") + "/dt=*/app_id=*/*.parquet"
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(files)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if found is None or len(found) == 0:
        return spark.createDataFrame([], TASK_TABLE_SCHEMA).select(*cols)
    return spark.read.schema(TASK_TABLE_SCHEMA).option("basePath", target).parquet(files).select(*cols)


def task_failure_reasons(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.task_failure_reasons(distinct_tasks(spark, root, zone))


def executor_hotspots(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.executor_hotspots(distinct_tasks(spark, root, zone, ["host", "reason", "run_ms"]))


def peak_running_tasks(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return CP.peak_running_tasks(distinct_tasks(spark, root, zone, ["launch_time", "finish_time"]))


def spill_heavy_stages(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.spill_heavy_stages(distinct_tasks(spark, root, zone))


def gc_pressure_stages(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.gc_pressure_stages(distinct_tasks(spark, root, zone))


def shuffle_heavy_stages(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.shuffle_heavy_stages(distinct_tasks(spark, root, zone))


def task_locality_mix(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.task_locality_mix(distinct_tasks(spark, root, zone))


def approx_task_runtime_quantiles(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.approx_runtime_quantiles(task_records(spark, root, zone))


def approx_distinct_hosts(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.approx_distinct_hosts(task_records(spark, root, zone))


def heavy_hitter_exceptions(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.heavy_hitter_exceptions(task_records(spark, root, zone))


def sampled_task_records(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42,
                         zone: str | None = None) -> DataFrame:
    sample = TK.sample_tasks(task_table(spark, root, zone), fraction, seed)
    return sample.select("app_id", "stage_id", "stage_attempt_id", "task_id", "run_ms", "input_bytes",
                         "shuffle_read_bytes")


def task_stragglers(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.task_stragglers(task_table(spark, root, zone))


def daily_activity(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TK.daily_activity(read_events(spark, root, TK.DAILY_SCHEMA, zone))


# ---------------------------------------------------------------- application reports
def app_summary(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.app_summary(read_events(spark, root, AP.APP_SUMMARY_SCHEMA, zone))


def recurring_app_slowdowns(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return CP.recurring_app_slowdowns(app_summary(spark, root, zone))


def job_failure_causes(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    events = read_events(spark, root, FL.JOB_FAILURE_SCHEMA, zone, containing=FL.JOB_FAILURE_EVENTS)
    return FL.job_failure_causes(events, distinct_tasks(spark, root, zone, ["reason", "class_name", "host"]))


def job_durations(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.job_durations(read_events(spark, root, AP.JOB_SCHEMA, zone, containing=[AP.JOB_START, E.JOB_END]))


def stage_retries(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.stage_retries(read_events(spark, root, AP.STAGE_INFO_SCHEMA, zone,
                                        containing=[AP.STAGE_SUBMITTED, AP.STAGE_COMPLETED]))


def stage_critical_path(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.stage_critical_path(read_events(spark, root, AP.STAGE_INFO_SCHEMA, zone,
                                              containing=[AP.JOB_START, AP.STAGE_COMPLETED]))


def executor_lifetimes(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.executor_lifetimes(read_events(spark, root, AP.EXECUTOR_SCHEMA, zone,
                                             containing=[AP.EXECUTOR_ADDED, AP.EXECUTOR_REMOVED]))


def sql_plan_profile(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.sql_plan_profile(read_events(spark, root, AP.SQL_EXECUTION_SCHEMA, zone,
                                           containing=[AP.SQL_EXECUTION_START]))


def app_config_profile(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.app_config_profile(read_events(spark, root, AP.ENVIRONMENT_SCHEMA, zone,
                                             containing=[E.ENVIRONMENT_UPDATE], lineage="rows"))


def yarn_tag_counts(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return AP.yarn_tag_counts(read_events(spark, root, AP.ENVIRONMENT_SCHEMA, zone,
                                          containing=[E.ENVIRONMENT_UPDATE]))


def held_executors(spark: SparkSession, root: str, apps: DataFrame, zone: str | None = None) -> DataFrame:
    """When the executors of the applications summarised in ``apps`` were held, and with how many cores."""
    last = task_records(spark, root, zone).groupBy("app_id").agg(F.max("finish_time").alias("last_finish"))
    return US.held_executors(executor_lifetimes(spark, root, zone), apps, last)


def resource_chargeback(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    apps = app_summary(spark, root, zone)
    return US.resource_chargeback(apps, app_config_profile(spark, root, zone), held_executors(spark, root, apps, zone))


def app_idle_time(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    apps = AP.app_times(read_events(spark, root, AP.APP_TIMES_SCHEMA, zone, containing=[AP.APP_START, AP.APP_END]))
    tasks = distinct_tasks(spark, root, zone, ["launch_time", "finish_time"])
    return US.app_idle_time(apps, tasks, held_executors(spark, root, apps, zone))


def settings_between_runs(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    apps = AP.app_times(read_events(spark, root, AP.APP_TIMES_SCHEMA, zone, containing=[AP.APP_START, AP.APP_END]))
    environments = AP.latest_environment(read_events(spark, root, AP.ENVIRONMENT_SCHEMA, zone,
                                                     containing=[E.ENVIRONMENT_UPDATE], lineage="rows"))
    return CM.settings_between_runs(apps, environments)


def slow_hosts(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return CM.slow_hosts(distinct_tasks(spark, root, zone, ["host", "reason", "run_ms"]))


def repeated_query_cost(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    events = read_events(spark, root, CM.QUERY_COST_SCHEMA, zone, containing=CM.QUERY_COST_EVENTS)
    return CM.repeated_query_cost(events, distinct_tasks(spark, root, zone, ["run_ms"]))


# ---------------------------------------------------------------- raw records
def log_health_report(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Applications whose event logs can't be read in full, and the records of all others."""
    return health.application_health(event_table(spark, root, zone=zone))


def raw_lines(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """The log lines at ``root`` read as text, with source_path and partitions."""
    return LogTable.create(spark, root, "text", None, False, zone).read(lineage=True)


def compact_dedup_events(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return R.dedup_records(raw_lines(spark, root, zone))


def reserved_field_report(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return R.reserved_fields(raw_lines(spark, root, zone))


def quarantine_malformed_json(spark: SparkSession, roots: dict, target: str | None = None,
                              zone: str | None = None) -> DataFrame:
    """Quarantine rows of malformed JSON lines from several log roots.

    ``roots`` maps the root name to report (for example its configured directory)
    to the path to read. With ``target``, the quarantine table is written there as the
    next Parquet version and read back.
    """
    parts = [R.quarantine(raw_lines(spark, path, zone), name) for name, path in roots.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if target is None:
        return out
    return spark.read.parquet(versions.write(out, target))


def valid_json_records(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """The lines that are well-formed JSON records, passed on unchanged."""
    valid, _ = R.split_malformed(raw_lines(spark, root, zone))
    return valid


# ---------------------------------------------------------------- learned reports
def job_failure_classifier(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return MD.job_failure_classifier(read_events(spark, root, MD.FEATURE_SCHEMA, zone, containing=MD.JOB_EVENTS))


def stage_duration_forecast(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return MD.stage_duration_forecast(read_events(spark, root, MD.FEATURE_SCHEMA, zone, containing=MD.STAGE_EVENTS))
