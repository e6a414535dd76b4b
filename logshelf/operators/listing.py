"""Discovery rules and partitions over a file listing table.

A listing has one row per file: ``root_dir``, ``rel_path`` (below the root, '/'-separated,
not URL-encoded) and ``modified_at``, often with a ``file_id``. Such a table may come
from a storage inventory or from ``LogTable.files()``; the same column rules apply as
in a scan, so listing-based answers agree with what a read would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.functions import paths as P
from logshelf.functions.times import local_wall_time
from logshelf.sources.table import partition_strings, validate_partition_spec


def _rel() -> Column:
    return F.col("rel_path")


def completed_only(listing: DataFrame) -> DataFrame:
    """Every listed file with ``kept``: whether the engine reads it."""
    return listing.select("file_id", P.is_kept(_rel()).alias("kept"))


def flat_files(listing: DataFrame) -> DataFrame:
    """Kept files directly under their root, with their application id."""
    return (listing.filter(P.is_kept(_rel()) & P.is_flat(_rel()))
            .select("file_id", "root_dir", "rel_path", P.app_id(_rel()).alias("app_id")))


def app_dirs(listing: DataFrame) -> DataFrame:
    """Kept files inside first-level application directories (not rolling logs)."""
    inside = ~P.is_flat(_rel()) & ~P.top_segment(_rel()).startswith(P.ROLLING_DIR_PREFIX)
    return (listing.filter(P.is_kept(_rel()) & inside)
            .select("file_id", "root_dir", "rel_path", P.app_id(_rel()).alias("app_id")))


def rolling_logs(listing: DataFrame) -> DataFrame:
    """Files below ``eventlog_v2_`` directories, whether they are read, and their app id."""
    rolling = ~P.is_flat(_rel()) & P.top_segment(_rel()).startswith(P.ROLLING_DIR_PREFIX)
    return listing.filter(rolling).select("file_id", "rel_path", P.app_id(_rel()).alias("app_id"),
                                          P.is_kept(_rel()).alias("kept"))


def _dt(zone: Column | str) -> Column:
    return F.substring(_wall(zone).cast("string"), 1, 10)


def _hour(zone: Column | str) -> Column:
    return F.substring(_wall(zone).cast("string"), 12, 2)


def _wall(zone: Column | str) -> Column:
    return local_wall_time(F.col("modified_at"), zone)


def with_partitions(listing: DataFrame, zone: Column | str = "UTC") -> DataFrame:
    """Kept files with dt, hour (in ``zone``, a name or a column) and app_id."""
    return listing.filter(P.is_kept(_rel())).withColumns(
        {"dt": _dt(zone), "hour": _hour(zone), "app_id": P.app_id(_rel())})


def partition_time(listing: DataFrame, zone: str = "UTC") -> DataFrame:
    """Date and hour partition of each kept file from its own modification time."""
    return with_partitions(listing, zone).select("file_id", "dt", "hour")


def partition_time_by_table(listing: DataFrame, tables: DataFrame) -> DataFrame:
    """Partitions of each table's kept files in the table's own time zone.

    ``tables`` holds validated catalog rows (``table_name``, ``log_dir``, ``zone``); it is
    joined to the listing on the directory, so each file appears once per table.
    """
    joined = listing.join(tables.select("table_name", F.col("log_dir").alias("root_dir"), "zone"), "root_dir")
    return with_partitions(joined, F.col("zone")).select("table_name", "file_id", "dt", "hour")


def list_partitions(listing: DataFrame, root_dir: str, zone: str = "UTC", spec=None) -> DataFrame:
    """Sorted ``dt=…/hour=…/app_id=…`` partitions of a root, optionally narrowed by a spec.

    Works on the listing alone, so no file content is read; empty and damaged files
    count like any other listed file.
    """
    pairs = list(spec.items()) if isinstance(spec, dict) else list(spec or [])
    validate_partition_spec(pairs)
    files = with_partitions(listing.filter(F.col("root_dir") == root_dir), zone)
    for name, value in pairs:
        files = files.filter(F.col(name) == F.lit(value)) if value is not None else files.filter(F.lit(False))
    return partition_strings(files)


def partition_inventory(listing: DataFrame, root_dir: str, zone: str = "UTC") -> DataFrame:
    """Number of kept files per (dt, hour, app_id) partition of a root."""
    files = with_partitions(listing.filter(F.col("root_dir") == root_dir), zone)
    return files.groupBy("dt", "hour", "app_id").agg(F.count(F.lit(1)).alias("files"))
