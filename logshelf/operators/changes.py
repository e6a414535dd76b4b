"""Applying reported file changes to a file listing, and merging the effect into tables.

Changes (``touch``, ``delete``, ``copy``, ``complete``) refer to listed files by id and
apply in ``changed_at`` order (ties by ``change_id``), whatever order they were
observed in; a change reported twice counts once. A change to a file that is already
gone does nothing, and so does a copy onto a path that is occupied at that moment.

Per-file order is resolved with windows partitioned by file id. Whether a copy's
target path is free depends on every file that ever sits at that path, so copy
attempts are settled per target path in a grouped pandas step; each group holds one
path's history only.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.functions import paths as P

# Ship this module's code with its pandas functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SNAPSHOT_COLUMNS = ["root_dir", "rel_path", "modified_at"]


def _key(ts: str = "changed_at", cid: str = "change_id") -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(cid).alias("c"))


def effective_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes that still apply: those not preceded by a delete of their file."""
    once = changes.dropDuplicates(["change_id"])
    before = (Window.partitionBy("file_id").orderBy("changed_at", "change_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    gone = F.coalesce(F.max((F.col("kind") == "delete").cast("int")).over(before), F.lit(0))
    return once.withColumn("_gone", gone).filter(F.col("_gone") == 0).drop("_gone")


def _settle_copies(pdf: pd.DataFrame) -> pd.DataFrame:
    """Copy attempts at one path that find it free, in change order."""
    segs = pdf[pdf["kind"] == "segment"]
    spans = [((r.start_t, r.start_c) if not pd.isna(r.start_c) else None,
              (r.end_t, r.end_c) if not pd.isna(r.end_c) else None) for r in segs.itertuples(index=False)]
    tries = pdf[pdf["kind"] == "copy"].sort_values(["start_t", "start_c"], kind="stable")
    done = []
    for r in tries.itertuples(index=False):
        key = (r.start_t, r.start_c)
        busy = any((s is None or s < key) and (e is None or key < e) for s, e in spans)
        if not busy:
            spans.append((key, None))
            done.append((r.root_dir, r.rel_path, int(r.start_t)))
    return pd.DataFrame(done, columns=["root_dir", "rel_path", "modified_us"])


def apply_changes(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """The listing after all changes: one row per file (root_dir, rel_path, modified_at)."""
    eff = effective_changes(changes)
    files = listing.select("file_id", "root_dir", "rel_path", "modified_at")
    # Final state of listed files.
    last = Window.partitionBy("file_id").orderBy("changed_at", "change_id")
    state = eff.filter(F.col("kind").isin("touch", "complete", "delete")).groupBy("file_id").agg(
        F.max((F.col("kind") == "delete").cast("int")).alias("deleted"),
        F.max_by(F.when(F.col("kind") == "complete", F.col("new_rel_path")),
                 F.when(F.col("kind") == "complete", _key())).alias("new_path"),
        F.max(F.when(F.col("kind").isin("touch", "complete"), F.col("changed_at"))).alias("new_time"),
    )
    current = files.join(state, "file_id", "left").filter(F.coalesce("deleted", F.lit(0)) == 0).select(
        "root_dir", F.coalesce("new_path", "rel_path").alias("rel_path"),
        F.coalesce("new_time", "modified_at").alias("modified_at"))
    # Path occupancy segments of listed files: original path, then each completed path.
    moves = eff.filter(F.col("kind").isin("complete", "delete")).join(files.select("file_id", "root_dir"), "file_id")
    moves = moves.withColumn("_next", F.lead(_key()).over(last)).withColumn("_first", F.row_number().over(last))
    first_move = moves.filter("_first = 1").select("file_id", _key().alias("_end"))
    original = files.join(first_move, "file_id", "left").select(
        "root_dir", "rel_path", F.lit(None).cast("bigint").alias("start_t"),
        F.lit(None).cast("bigint").alias("start_c"), F.unix_micros("_end.t").alias("end_t"), F.col("_end.c").alias("end_c"))
    moved = moves.filter(F.col("kind") == "complete").select(
        "root_dir", F.col("new_rel_path").alias("rel_path"), F.unix_micros("changed_at").alias("start_t"),
        F.col("change_id").alias("start_c"), F.unix_micros("_next.t").alias("end_t"), F.col("_next.c").alias("end_c"))
    segments = original.unionByName(moved).withColumn("kind", F.lit("segment"))
    attempts = eff.filter(F.col("kind") == "copy").join(files.select("file_id", "root_dir"), "file_id").select(
        "root_dir", F.col("new_rel_path").alias("rel_path"), F.unix_micros("changed_at").alias("start_t"),
        F.col("change_id").alias("start_c"), F.lit(None).cast("bigint").alias("end_t"),
        F.lit(None).cast("bigint").alias("end_c"), F.lit("copy").alias("kind"))
    targets = attempts.select("root_dir", "rel_path").distinct()
    history = segments.join(targets, ["root_dir", "rel_path"], "left_semi").unionByName(attempts)
    # Instants pass through pandas as integers: its local times are ambiguous where clocks are set back.
    copies = history.groupBy("root_dir", "rel_path").applyInPandas(
        _settle_copies, "root_dir string, rel_path string, modified_us bigint")
    return current.unionByName(copies.select("root_dir", "rel_path", F.timestamp_micros("modified_us").alias("modified_at")))


def merge_by_key(current: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``fresh`` into ``current``: changed keys are replaced, vanished keys deleted.

    Keys whose rows are identical on both sides keep their current row, so merging
    the same state twice changes nothing.
    """
    values = [c for c in fresh.columns if c not in keys]
    old = current.select(*keys, F.struct(*values).alias("_old"))
    new = fresh.select(*keys, F.struct(*values).alias("_new"))
    diff = old.join(new, keys, "full_outer").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    changed = diff.select(*keys)
    kept = current.join(changed, keys, "left_anti")
    upserts = diff.filter(F.col("_new").isNotNull()).select(*keys, "_new.*")
    return kept.unionByName(upserts)


def app_status(files: DataFrame) -> DataFrame:
    """One row per event-log application: in_progress and the latest kept file time.

    Files count when they lie directly under the root or in a first-level rolling
    directory; paths with hidden or underscore segments are ignored. A file directly under the root belongs to the
    same application with or without ``.inprogress`` at its end.
    """
    rel = F.col("rel_path")
    top = P.top_segment(rel)
    flat = P.is_flat(rel)
    rolling = ~flat & top.startswith(P.ROLLING_DIR_PREFIX)
    visible = ~rel.rlike(r"(^|/)[._]")
    rows = files.filter((flat | rolling) & visible).withColumn(
        "app_id", P.app_id_of_entry(F.when(flat, F.regexp_replace(rel, r"\.inprogress\z", "")).otherwise(top)))
    marker = (flat & rel.endswith(".inprogress")) | (
        rolling & (P.leaf_segment(rel) == F.concat(F.lit("appstatus_"), F.col("app_id"), F.lit(".inprogress"))))
    return rows.groupBy("app_id").agg(
        F.bool_or(marker).alias("in_progress"),
        F.max(F.when(P.is_kept(rel), F.col("modified_at"))).alias("last_modified"))
