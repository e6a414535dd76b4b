"""Errors of all kinds of logs side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.operators.eventlog import JOB_END, field
from logshelf.operators.text import HOUR_MICROS, floor_instant, log_level_counts, service_error_rate, utc_instant

INCIDENT_SCHEMA = "`Event` STRING, `Job ID` BIGINT, `Completion Time` BIGINT, `Job Result` STRUCT<`Result`: STRING>"
KINDS = ["failed_jobs", "worker_errors", "container_errors", "service_errors", "gateway_errors"]


def failed_job_hours(events: DataFrame) -> DataFrame:
    """Failed jobs per application and hour; a job counts once, when it was first reported to have failed."""
    failed = events.filter((F.col("Event") == JOB_END) & (field("Job Result.Result") == "JobFailed"))
    jobs = failed.groupBy("app_id", field("Job ID").alias("job_id")).agg(F.timestamp_millis(F.min("Completion Time")).alias("at"))
    return _per_hour(jobs, F.col("at"))


def log4j_error_hours(lines: DataFrame) -> DataFrame:
    """Lines of level ERROR or FATAL per application and hour."""
    return log_level_counts(lines).filter(F.col("level").isin("ERROR", "FATAL")).select("app_id", "hour", F.col("lines").alias("n"))


def service_error_hours(records: DataFrame) -> DataFrame:
    return service_error_rate(records).filter("errors > 0").select("app_id", "hour", F.col("errors").alias("n"))


def gateway_error_hours(requests: DataFrame) -> DataFrame:
    """Requests that a gateway answered with a server error, per application and hour."""
    return _per_hour(requests.filter(F.col("status").rlike("^5[0-9][0-9]$")), utc_instant(F.col("ts")))


def _per_hour(rows: DataFrame, at: Column) -> DataFrame:
    return rows.groupBy("app_id", floor_instant(at, HOUR_MICROS).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def incident_timeline(errors: dict[str, DataFrame]) -> DataFrame:
    """One row for each hour with an error: the errors of each kind, and how many applications had any.

    ``errors`` maps the names in ``KINDS`` to counts ``n`` per ``app_id`` and ``hour``. Errors without a valid time are left out.
    """
    rows = None
    for kind, counts in errors.items():
        part = counts.filter("hour IS NOT NULL").select("hour", "app_id", "n", F.lit(kind).alias("kind"))
        rows = part if rows is None else rows.union(part)
    return rows.groupBy("hour").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in KINDS],
        F.countDistinct("app_id").alias("affected_apps"))
