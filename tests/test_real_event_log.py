import os
import subprocess
import sys
import textwrap

import pytest

from logshelf.plans import events as EV
from logshelf.sources.table import LogTable

APP = textwrap.dedent("""
    import sys
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").appName("event-log-probe")
             .config("spark.ui.enabled", "false")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", sys.argv[1])
             .config("spark.eventLog.rolling.enabled", "true")
             .config("spark.yarn.tags", "probe,KYUUBI")
             .getOrCreate())
    df = spark.range(0, 200000, numPartitions=4).withColumn("k", F.col("id") % 17)
    df.groupBy("k").agg(F.sum("id")).collect()
    try:
        spark.range(10).select(F.raise_error(F.lit("probe failure"))).collect()
    except Exception:
        pass
    spark.stop()
""")


@pytest.fixture(scope="module")
def real_log(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark-history")
    script = root.parent / "probe_app.py"
    script.write_text(APP)
    subprocess.run([sys.executable, str(script), "file://" + str(root)], check=True, timeout=600,
                   capture_output=True)
    return str(root)


def test_reads_a_log_spark_wrote(spark, real_log):
    names = [f for _, _, fs in os.walk(real_log) for f in fs if not f.startswith(".")]
    assert any(n.startswith("events_") for n in names)
    events = LogTable.create(spark, real_log, "json", "`Event` STRING", time_zone="UTC").read()
    kinds = {r.Event for r in events.select("Event").distinct().collect()}
    assert {"SparkListenerTaskEnd", "SparkListenerJobEnd", "SparkListenerEnvironmentUpdate"} <= kinds
    assert {r.app_id for r in events.select("app_id").distinct().collect()} == {
        n[len("eventlog_v2_"):] for n in os.listdir(real_log) if n.startswith("eventlog_v2_")}


def test_documented_analyses_on_a_real_log(spark, real_log):
    skewed = EV.skewed_stages(spark, real_log, "UTC").collect()
    assert skewed and all(r.max_runtime >= r.p75 >= 0 for r in skewed)
    failed = EV.failed_jobs(spark, real_log, "UTC").collect()
    assert len(failed) == 1 and "probe failure" in (failed[0].error_message or "")
    assert EV.slow_deserialization(spark, real_log, "UTC").count() > 0
    assert EV.tagged_apps(spark, real_log, zone="UTC").count() == 1
    assert EV.tagged_skewed_stages(spark, real_log, zone="UTC").count() == len(skewed)
    EV.stage_throughput(spark, real_log, zone="UTC").collect()
    assert EV.app_summary(spark, real_log, "UTC").first().tasks > 0
