"""Tables kept as numbered versions under a folder: ``<target>/version=<n>``.

A write never replaces or deletes existing data: it adds the next version, and the
table is its latest complete version (one whose Spark commit left a ``_SUCCESS``
marker). Re-running a job therefore replaces the table's rows without duplicating
them, a failed write leaves the previous version readable, and older versions stay
available until someone removes them on purpose.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_RE = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the complete versions under ``target``, ascending."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION_RE.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(target: str, number: int) -> str:
    return target.rstrip("/") + f"/version={number}"


def latest(spark: SparkSession, target: str) -> str | None:
    """Path of the latest complete version, or None."""
    found = versions(spark, target)
    return version_path(target, found[-1]) if found else None


def write(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``target``; returns its path."""
    spark = df.sparkSession
    fs, root, jvm = _fs(spark, target)
    taken = []
    if fs.exists(root):
        taken = [int(m.group(1)) for s in fs.listStatus(root)
                 if (m := _VERSION_RE.match(s.getPath().getName()))]
    path = version_path(target, max(taken, default=-1) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
