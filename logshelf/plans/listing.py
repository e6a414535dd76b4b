"""Reports over a folder of catalog tables: the file listing and the catalog settings.

``tables_dir`` holds Parquet tables named ``log_files`` (file listing: file_id, root_dir,
rel_path, modified_at), ``log_roots`` (catalog settings) and ``file_changes`` (reported
changes to listed files). Every function takes (spark, tables_dir).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.operators import listing as L
from logshelf.operators import text as TX
from logshelf.sources import catalog

SPARK_EVENTS_ROOT = "/data/logs/spark-events"
HOT_APP = "application_1787900000000_0001"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def discover_completed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed file, whether the engine reads it."""
    return L.completed_only(listing(spark, tables_dir))


def discover_flat_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application id of each kept file lying directly under its root."""
    return L.flat_files(listing(spark, tables_dir))


def discover_app_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application id of each kept file inside a first-level application directory."""
    return L.app_dirs(listing(spark, tables_dir))


def discover_rolling_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of rolling event-log directories, whether they are read, and their app id."""
    return L.rolling_logs(listing(spark, tables_dir))


def partition_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC date and hour partition of each kept file."""
    return L.partition_time(listing(spark, tables_dir), "UTC")


def partition_time_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of each catalog table's kept files in the table's own zone.

    Tables with an unknown format or an empty or unknown zone give no rows.
    """
    roots = read_table(spark, tables_dir, "log_roots")
    return L.partition_time_by_table(listing(spark, tables_dir), catalog.zoned_entries(spark, roots))


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the Spark event-log table, from the listing alone."""
    return L.list_partitions(listing(spark, tables_dir), SPARK_EVENTS_ROOT, "UTC")


def list_partitions_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions of the Spark event-log table for one application."""
    return L.list_partitions(listing(spark, tables_dir), SPARK_EVENTS_ROOT, "UTC", {"app_id": HOT_APP})


def validate_log_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First problem (format, schema, time_zone) of each catalog entry."""
    return catalog.validate(spark, read_table(spark, tables_dir, "log_roots"))


def read_option_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings of one catalog entry that a read of another would refuse as options."""
    return catalog.read_option_conflicts(spark, read_table(spark, tables_dir, "log_roots"))


LINE_ROOTS = {
    "/data/logs/spark-events": "json_lines",
    "/data/logs/service-json": "json_lines",
    "/data/logs/gateway-csv": "text_lines",
    "/data/logs/worker-text": "text_lines",
}


def stored_lines(spark: SparkSession, tables_dir: str, root_dir: str, sound_only: bool = False) -> DataFrame:
    """Lines of a text log root from the ``text_lines`` table, with the numbers they are stored under.

    Columns: source_path, app_id, line_no and value, for kept files. With ``sound_only``, damaged files and
    Spark-framed LZ4/Snappy files are left out.
    """
    files = listing(spark, tables_dir).filter(F.col("root_dir") == root_dir)
    if sound_only:
        files = files.filter(F.col("damage").isNull() & ~F.col("rel_path").endswith(".lz4")
                             & ~F.col("rel_path").endswith(".snappy"))
    lines = read_table(spark, tables_dir, "text_lines").select("file_id", "line_no", "value")
    return L.with_partitions(files, "UTC").join(lines, "file_id").select(
        F.col("rel_path").alias("source_path"), "app_id", "line_no", F.regexp_replace("value", "\r\\z", "").alias("value"))


def stack_trace_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error reports of several lines in the stored worker logs."""
    return TX.stack_trace_blocks(stored_lines(spark, tables_dir, "/data/logs/worker-text", sound_only=True))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gateway logs that lack the header line or repeat it."""
    return TX.csv_header_check(stored_lines(spark, tables_dir, "/data/logs/gateway-csv"))


def log_volume_by_partition(spark: SparkSession, tables_dir: str, roots: dict | None = None) -> DataFrame:
    """Files and content lines per (root_dir, dt, hour, app_id) of the line-based log roots.

    Uses the listing and the stored line tables, so empty files count as files with
    no lines. Damaged files and Spark-framed LZ4/Snappy files are left out.
    """
    roots = roots or LINE_ROOTS
    files = listing(spark, tables_dir).filter(
        F.col("root_dir").isin(list(roots)) & F.col("damage").isNull()
        & ~F.col("rel_path").endswith(".lz4") & ~F.col("rel_path").endswith(".snappy"))
    counts = None
    for name in sorted(set(roots.values())):
        c = read_table(spark, tables_dir, name).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
        counts = c if counts is None else counts.unionByName(c)
    per_file = L.with_partitions(files, "UTC").join(counts, "file_id", "left")
    return per_file.groupBy("root_dir", "dt", "hour", "app_id").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))
