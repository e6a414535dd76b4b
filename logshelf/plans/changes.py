"""Keeping listing-derived tables current as file changes are reported.

The listing (``log_files``) and the change feed (``file_changes``) are Parquet tables
in ``tables_dir``. Derived tables live under a ``target`` folder as numbered versions
(``version=<n>``): each merge writes the next version from the previous one and the
changed keys only, so a reader always sees a complete version and a failed merge
leaves the last good one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.operators import changes as C
from logshelf.operators import listing as L
from logshelf.plans.listing import SPARK_EVENTS_ROOT, listing, read_table
from logshelf.sources import versions


def file_listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current files after applying every reported change: root_dir, rel_path, modified_at."""
    return C.apply_changes(listing(spark, tables_dir), read_table(spark, tables_dir, "file_changes"))


MERGED_CHANGES = "merged-changes"


def _observed_cuts(changes: DataFrame, batches: int) -> list:
    """Times that part the changes into about equal batches; the last is the latest observation."""
    times = changes.select(F.unix_micros("observed_at").alias("us"))
    shares = [(i + 1) / batches for i in range(batches - 1)]
    found = times.agg(F.percentile_approx("us", shares or [1.0]).alias("inner"), F.max("us").alias("last")).first()
    return [] if found["last"] is None else sorted({*(found["inner"] if shares else []), found["last"]})


def _merged_ids(spark: SparkSession, record: str) -> DataFrame | None:
    done = [versions.version_path(record, n) for n in versions.versions(spark, record)]
    return spark.read.parquet(*done) if done else None


def _merge_in_batches(spark: SparkSession, tables_dir: str, target: str, derive, keys: list[str],
                      batches: int) -> DataFrame:
    """Merge reported changes into the table at ``target``, batch by batch in observed order.

    The table starts from its latest version, or from the listing when it has none.
    Each batch writes the next version, then records its change ids beside the table. Later
    runs merge only changes that are not recorded, so a repeated run writes nothing.
    """
    files = listing(spark, tables_dir)
    changes = read_table(spark, tables_dir, "file_changes")
    existing = versions.latest(spark, target)
    if existing is None:
        current = spark.read.parquet(versions.write(derive(files.select("root_dir", "rel_path", "modified_at")), target))
    else:
        current = spark.read.parquet(existing)
    record = f"{target.rstrip('/')}/{MERGED_CHANGES}"
    merged = _merged_ids(spark, record)
    if merged is None:
        merged = changes.select("change_id").limit(0)
    ids = merged.select(F.col("change_id").alias("_merged")).distinct()
    applied = changes.join(ids, F.col("change_id").eqNullSafe(F.col("_merged")), "left_semi")
    pending = changes.join(ids, F.col("change_id").eqNullSafe(F.col("_merged")), "left_anti")
    before = None
    for cut in _observed_cuts(pending, batches):
        batch = pending.filter(F.unix_micros("observed_at") <= cut)
        fresh = derive(C.apply_changes(files, applied.unionByName(batch)))
        current = spark.read.parquet(versions.write(C.merge_by_key(current, fresh, keys), target))
        new = batch if before is None else batch.filter(F.unix_micros("observed_at") > before)
        versions.write(new.select("change_id").distinct(), record)
        before = cut
    return current


def partition_inventory_upsert(spark: SparkSession, tables_dir: str, target: str, batches: int = 3,
                               root_dir: str = SPARK_EVENTS_ROOT) -> DataFrame:
    """Partition inventory (files per dt, hour, app_id) of a root, kept current by merges.

    Built from the listing, then the changes are merged batch by batch in the order
    they were observed. Each batch re-derives the inventory from the listing and all
    changes seen so far (applied in change-time order), and merges only the partitions
    whose counts changed; emptied partitions are deleted, and a batch merged twice
    changes nothing.
    """
    def derive(files: DataFrame) -> DataFrame:
        return L.partition_inventory(files, root_dir, "UTC")
    return _merge_in_batches(spark, tables_dir, target, derive, ["dt", "hour", "app_id"], batches)


def app_status_upsert(spark: SparkSession, tables_dir: str, target: str, batches: int = 3,
                      root_dir: str = SPARK_EVENTS_ROOT) -> DataFrame:
    """One row per Spark application (in_progress, last_modified), upserted by app_id as files change."""
    def derive(files: DataFrame) -> DataFrame:
        return C.app_status(files.filter(F.col("root_dir") == root_dir))
    return _merge_in_batches(spark, tables_dir, target, derive, ["app_id"], batches)
