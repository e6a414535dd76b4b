import datetime as dt
import random

from pyspark.sql import functions as F

from logshelf.operators import changes as C
from logshelf.plans import changes as PC
from logshelf.sources import versions

# Listings and change feeds below are made up for the tests.
BASE = dt.datetime(2026, 9, 1)


def simulate(files, changes):
    """Apply changes one by one, in change-time order (a plain sequential model)."""
    state = {fid: {"root": r, "path": p, "t": t} for fid, r, p, t in files}
    copies = []
    seen = set()
    for cid, fid, kind, at, new in sorted(changes, key=lambda c: (c[3], c[0])):
        if cid in seen:
            continue
        seen.add(cid)
        f = state.get(fid)
        if f is None:
            continue
        if kind == "touch":
            f["t"] = at
        elif kind == "delete":
            del state[fid]
        elif kind == "complete":
            f["path"], f["t"] = new, at
        elif kind == "copy":
            taken = {(g["root"], g["path"]) for g in state.values()} | {(r, p) for r, p, _ in copies}
            if (f["root"], new) not in taken:
                copies.append((f["root"], new, at))
    return sorted([(g["root"], g["path"], g["t"]) for g in state.values()] + copies)


def test_snapshot_matches_sequential_model(spark):
    rng = random.Random(3)
    files = [(i, "/r", f"f{i}", BASE + dt.timedelta(hours=i)) for i in range(12)]
    changes = []
    for cid in range(40):
        fid = rng.randrange(12)
        kind = rng.choice(["touch", "delete", "copy", "complete", "copy"])
        new = {"copy": f"f{rng.randrange(15)}", "complete": f"g{rng.randrange(4)}"}.get(kind)
        changes.append((cid, fid, kind, BASE + dt.timedelta(days=1, minutes=rng.randrange(500)), new))
    changes.append(changes[5])  # the same change reported twice
    fdf = spark.createDataFrame(files, "file_id long, root_dir string, rel_path string, modified_at timestamp")
    cdf = spark.createDataFrame(changes, "change_id long, file_id long, kind string, changed_at timestamp, "
                                         "new_rel_path string").withColumn("observed_at", F.col("changed_at"))
    got = sorted(tuple(r) for r in C.apply_changes(fdf, cdf).collect())
    assert got == simulate(files, changes)


def test_merge_by_key_is_idempotent(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, n long")
    new = spark.createDataFrame([("a", 1), ("b", 5), ("d", 4)], "k string, n long")
    once = C.merge_by_key(cur, new, ["k"])
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1), ("b", 5), ("d", 4)]
    twice = C.merge_by_key(once, new, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == [("a", 1), ("b", 5), ("d", 4)]


def test_app_status(spark):
    rows = [("eventlog_v2_x/events_1_x", BASE), ("eventlog_v2_x/appstatus_x.inprogress", BASE),
            ("y.zstd", BASE), ("z.inprogress", BASE), ("y.inprogress", BASE), ("_tmp/w", BASE), ("dir/part-0", BASE)]
    files = spark.createDataFrame(rows, "rel_path string, modified_at timestamp")
    got = {r.app_id: (r.in_progress, r.last_modified) for r in C.app_status(files).collect()}
    assert got == {"x": (True, BASE), "y": (True, BASE), "z": (True, None)}


def test_copies_keep_their_instant_where_clocks_are_set_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    listing = spark.sql("SELECT 1L file_id, '/r' root_dir, 'a' rel_path, timestamp_seconds(0) modified_at")
    instants = [1793511000 + h * 3600 for h in range(3)]  # around 1 November 2026, 06:00 UTC
    changes = [(i, 1, "copy", t, f"b{i}") for i, t in enumerate(instants)]
    feed = spark.createDataFrame(changes, "change_id long, file_id long, kind string, t long, new_rel_path string").withColumn(
        "changed_at", F.timestamp_seconds("t"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = C.apply_changes(listing, feed).select("rel_path", F.unix_seconds("modified_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found)) == [("a", 0), *[(f"b{i}", t) for i, t in enumerate(instants)]]


def test_a_repeated_merge_publishes_no_version(spark, tmp_path):
    tables, target = str(tmp_path / "tables"), str(tmp_path / "inventory")
    files = [(i, "/logs", f"app_{i}", BASE + dt.timedelta(hours=i)) for i in range(6)]
    spark.createDataFrame(files, "file_id long, root_dir string, rel_path string, modified_at timestamp").write.parquet(
        f"{tables}/log_files.parquet")

    def report(changes):
        (spark.createDataFrame(changes, "change_id long, file_id long, kind string, changed_at timestamp, new_rel_path string")
         .withColumn("observed_at", F.col("changed_at")).write.mode("append").parquet(f"{tables}/file_changes.parquet"))

    def merge():
        found = PC.partition_inventory_upsert(spark, tables, target, 3, "/logs")
        return sorted(r.app_id for r in found.collect())

    report([(i, i, "delete", BASE + dt.timedelta(days=1, hours=i), None) for i in range(3)])
    assert merge() == ["app_3", "app_4", "app_5"]
    published = versions.versions(spark, target)
    assert merge() == ["app_3", "app_4", "app_5"]
    assert versions.versions(spark, target) == published
    # a change reported late, though observed before the others
    report([(9, 5, "delete", BASE + dt.timedelta(hours=12), None)])
    assert merge() == ["app_3", "app_4"]
    assert len(versions.versions(spark, target)) == len(published) + 1
