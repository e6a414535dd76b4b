from pyspark.sql import functions as F

from logshelf.functions import paths as P

CASES = [
    # rel_path, kept, app_id
    ("application_1_0002.zstd", True, "application_1_0002"),
    ("x.zstd._COPYING_", True, "x.zstd._COPYING_"),
    ("eventlog_v2_a.gz", True, "a"),
    ("x.gz.bz2", True, "x.gz"),
    ("dir.gz/part-0", True, "dir.gz"),
    ("eventlog_v2_app/events_1_app.zstd", True, "app"),
    ("eventlog_v2_app/events_2_app.compact", True, "app"),
    ("eventlog_v2_app/appstatus_app", False, "app"),
    ("eventlog_v2_app/deep/events_3_app", True, "app"),
    ("eventlog_v2_app/.events_1_app.zstd.crc", False, "app"),
    ("app.inprogress", False, "app.inprogress"),
    ("eventlog_v2_app/events_1_app.inprogress", False, "app"),
    ("run.inprogress/part-0", False, "run.inprogress"),
    ("_tmp/application_9", False, "_tmp"),
    (".hidden", False, ".hidden"),
    ("a+b experiments/2026/09/part-0.json", True, "a+b experiments"),
    ("résumé job/part 1.json", True, "résumé job"),
    ("Eventlog_v2_X/notevents", True, "Eventlog_v2_X"),
]


def test_keep_rule_and_app_id(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in CASES], "rel string")
    got = {r.rel: (r.kept, r.app) for r in df.select(
        "rel", P.is_kept(F.col("rel")).alias("kept"), P.app_id(F.col("rel")).alias("app")).collect()}
    for rel, kept, app in CASES:
        assert got[rel] == (kept, app), rel


def test_relative_path_decodes_spark_paths(spark):
    df = spark.createDataFrame([("file:/logs/root/a%2Bb%20c/r%C3%A9sum%C3%A9+x.json",)], "p string")
    rel = df.select(P.relative_path(F.col("p"), "/logs/root").alias("r")).first().r
    assert rel == "a+b c/résumé+x.json"


def test_root_path_string():
    assert P.root_path_string("hdfs://nn:8020/logs/x/") == "/logs/x"
    assert P.root_path_string("file:/tmp/a") == "/tmp/a"
