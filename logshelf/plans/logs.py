"""Reports over worker text, gateway CSV and service JSON log directories.

Each function reads the directory at ``root`` through a ``LogTable`` and applies the
matching operator. ``zone`` is the partition time zone (None: the session zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.operators import containers as CT
from logshelf.operators import incidents as IN
from logshelf.operators import text as TX
from logshelf.operators.eventlog import JOB_END
from logshelf.sources.table import LogTable


def text_lines(spark: SparkSession, root: str, zone: str | None = None, lineage: bool | str = False) -> DataFrame:
    """One row per line of each kept file (``value``), then dt, hour, app_id."""
    return LogTable.create(spark, root, "text", None, False, zone).read(lineage=lineage)


def numbered_lines(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Lines with ``source_path`` and physical ``line_no`` within their file."""
    return TX.line_numbers(text_lines(spark, root, zone, lineage="rows"))


def gateway_requests(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Gateway CSV records: header line of each file dropped, all fields as strings."""
    return LogTable.create(spark, root, "csv", TX.GATEWAY_SCHEMA, False, zone, {"header": "true"}).read()


def service_records(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Service JSON records with ts, level and value as strings."""
    return LogTable.create(spark, root, "json", TX.SERVICE_SCHEMA, False, zone).read()


def log_level_counts(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.log_level_counts(text_lines(spark, root, zone))


def exception_signatures(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.exception_signatures(text_lines(spark, root, zone))


def stack_trace_blocks(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.stack_trace_blocks(numbered_lines(spark, root, zone))


def csv_header_check(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.csv_header_check(numbered_lines(spark, root, zone))


def gateway_status_counts(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.gateway_status_counts(gateway_requests(spark, root, zone))


def gateway_top_paths(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.gateway_top_paths(gateway_requests(spark, root, zone))


def gateway_latency_quantiles(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.gateway_latency_quantiles(gateway_requests(spark, root, zone))


def gateway_distinct_clients(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.gateway_distinct_clients(gateway_requests(spark, root, zone))


def service_error_rate(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return TX.service_error_rate(service_records(spark, root, zone))


def tfile_entries(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """TFile entries (key and value text) of an aggregated-log directory."""
    return LogTable.create(spark, root, "tfile", None, False, zone).read(withKeys=True)


def container_log_sizes(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return CT.container_log_sizes(tfile_entries(spark, root, zone))


def container_error_lines(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    return CT.container_error_lines(tfile_entries(spark, root, zone))


def log_template_mining(spark: SparkSession, worker_root: str, container_root: str,
                        zone: str | None = None) -> DataFrame:
    """Message templates over worker log lines and aggregated container log lines."""
    worker = text_lines(spark, worker_root, zone).select("app_id", F.lit("worker").alias("source"), "value")
    entries = tfile_entries(spark, container_root, zone).filter(F.col("key").startswith(CT.CONTAINER_PREFIX))
    container = entries.select("app_id", F.lit("container").alias("source"),
                               F.explode(F.split("value", "\n")).alias("value"))
    return TX.log_templates(worker.unionByName(container))


def incident_timeline(spark: SparkSession, events: str, workers: str, containers: str, services: str, gateways: str,
                      zone: str | None = None) -> DataFrame:
    """Errors per hour in the five given log directories."""
    jobs = LogTable.create(spark, events, "json", IN.INCIDENT_SCHEMA, False, zone).read(containing=[JOB_END])
    values = LogTable.create(spark, containers, "tfile", None, False, zone).read()
    return IN.incident_timeline({
        "failed_jobs": IN.failed_job_hours(jobs),
        "worker_errors": IN.log4j_error_hours(text_lines(spark, workers, zone)),
        "container_errors": IN.log4j_error_hours(values.select("app_id", F.explode(F.split("value", "\n")).alias("value"))),
        "service_errors": IN.service_error_hours(service_records(spark, services, zone)),
        "gateway_errors": IN.gateway_error_hours(gateway_requests(spark, gateways, zone))})
