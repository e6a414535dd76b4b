import json
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from logshelf.operators import apps as AP
from logshelf.operators import eventlog as E
from logshelf.operators import tasks as TK

# Event records below are made up for the tests.


def events_df(spark, schema, records):
    """Event records (app_id, dt, record dict) parsed with ``schema``, as a table read gives them."""
    lines = [(app, dt, json.dumps(rec) if isinstance(rec, dict) else rec) for app, dt, rec in records]
    raw = spark.createDataFrame(lines, "app_id string, dt string, line string")
    return raw.select(F.from_json("line", schema).alias("r"), "app_id", "dt", F.lit("10").alias("hour")).select(
        "r.*", "dt", "hour", "app_id")


def task(stage, attempt, tid, rt=None, reason="Success", **extra):
    metrics = {} if rt is None else {"Executor Run Time": rt}
    metrics.update(extra.pop("metrics", {}))
    rec = {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": attempt,
           "Task Info": {"Task ID": tid, **extra.pop("info", {})}, "Task End Reason": {"Reason": reason}}
    if metrics:
        rec["Task Metrics"] = metrics
    rec.update(extra)
    return rec


def test_skewed_stages_exact_p75_and_cut(spark):
    rng = np.random.default_rng(7)
    recs = []
    for app in ("a", "b"):
        for stage in range(60):
            for t in range(int(rng.integers(1, 9))):
                recs.append((app, "d", task(stage, t % 2, t, int(rng.integers(0, 10**6)))))
    recs.append(("a", "d", task(99, 0, 1)))               # no run time: ignored
    recs.append(("a", "d", "{torn"))                       # malformed line
    df = events_df(spark, E.STAGE_RUNTIME_SCHEMA, recs)
    got = {(r.app_id, r.stage_id): (r.p75, r.max_runtime) for r in E.skewed_stages(df).collect()}
    groups = {}
    for app, _, rec in recs:
        if isinstance(rec, dict) and rec.get("Task Metrics"):
            groups.setdefault((app, rec["Stage ID"]), []).append(rec["Task Metrics"]["Executor Run Time"])
    ranked = sorted(groups.items(), key=lambda kv: (-max(kv[1]), kv[0]))[:100]
    assert set(got) == {k for k, _ in ranked}
    for k, vals in ranked:
        assert got[k] == (float(np.percentile(vals, 75)), max(vals))


def test_failed_jobs_first_line(spark):
    def end(job, result, msg):
        exc = None if msg is None else {"Message": msg, "Stack Trace": ["at x"]}
        return {"Event": "SparkListenerJobEnd", "Job ID": job, "Job Result": {"Result": result, "Exception": exc}}
    recs = [("a", "d", end(1, "JobFailed", "boom\nat line")), ("a", "d", end(2, "JobFailed", "\nsecond")),
            ("a", "d", end(3, "JobFailed", None)), ("a", "d", end(4, "JobSucceeded", "x")),
            ("a", "d", end(1, "JobFailed", "boom\nat line"))]
    out = sorted((r.job_id, r.error_message) for r in E.failed_jobs(events_df(spark, E.FAILED_JOBS_SCHEMA, recs)).collect())
    assert out == [(1, "boom"), (1, "boom"), (2, ""), (3, None)]


def test_slow_deserialization_nulls_last(spark):
    recs = [("a", "d", task(1, 0, i, metrics={"Executor Deserialize Time": i})) for i in range(60)]
    recs += [("a", "d", task(1, 0, 100))]
    out = E.slow_deserialization(events_df(spark, E.DESERIALIZATION_SCHEMA, recs), limit=61).collect()
    assert [r.deserialize_time for r in out] == list(range(59, -1, -1)) + [None]


def test_tagged_apps_case_sensitive(spark):
    def env(tags):
        return {"Event": "SparkListenerEnvironmentUpdate", "Spark Properties": {} if tags is None else {"spark.yarn.tags": tags}}
    recs = [("a", "d", env("x,KYUUBI")), ("b", "d", env("kyuubi")), ("c", "d", env(None)), ("d", "d", env("Kyuubi,KYUUBI_1"))]
    assert sorted(r.app_id for r in E.tagged_apps(events_df(spark, E.ENVIRONMENT_SCHEMA, recs)).collect()) == ["a", "d"]


def test_stage_throughput_decimals_and_nulls(spark):
    mib = 1 << 20
    def t(tid, rt, inp, remote, local, out, reason="Success"):
        m = {"Input Metrics": {"Bytes Read": inp}, "Shuffle Read Metrics": {"Remote Bytes Read": remote,
             "Local Bytes Read": local}, "Shuffle Write Metrics": {"Shuffle Bytes Written": 0},
             "Output Metrics": {"Bytes Written": out}}
        return task(0, 0, tid, rt, reason, metrics=m)
    recs = [("a", "d", t(1, 1000, 10240 * mib, 0, 0, 0)), ("a", "d", t(2, 2000, 0, None, 5, 0)),
            ("a", "d", t(3, 500, 99 * mib, 0, 0, 0, reason="TaskKilled")),
            ("b", "d", t(1, 0, 20000 * mib, 0, 0, 0))]
    out = E.stage_throughput(events_df(spark, E.THROUGHPUT_SCHEMA, recs)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.app_id, r.task_count) == ("a", 2)
    assert r.executor_run_seconds == Decimal("3.000000")
    assert r.processed_mib == Decimal("10240.000000000")
    assert r.processed_mib_per_sec == Decimal("3413.33")


def test_distinct_tasks_latest_file_wins(spark):
    rows = [("a", "d", 1, 0, 5, 100, "2026-09-01 00:00:00", "f1"), ("a", "d", 1, 0, 5, 200, "2026-09-02 00:00:00", "f2"),
            ("a", "d", 1, 0, 6, 300, "2026-09-01 00:00:00", "f1")]
    recs = spark.createDataFrame(rows, "app_id string, dt string, stage_id int, stage_attempt_id int, task_id bigint, "
                                       "run_ms bigint, file_modified_at string, source_path string")
    recs = recs.withColumn("file_modified_at", F.to_timestamp("file_modified_at"))
    for c in TK.TASK_COLUMNS:
        if c not in recs.columns:
            recs = recs.withColumn(c, F.lit(None).cast("string" if c in ("executor_id", "host", "reason", "class_name", "locality") else "bigint"))
    got = {r.task_id: r.run_ms for r in TK.distinct_tasks(recs).collect()}
    assert got == {5: 200, 6: 300}


def test_memory_settings_in_mib(spark):
    df = spark.createDataFrame([(v,) for v in ["4g", "512m", "2048", "1T", "1024k", "x", None, "8G"]], "m string")
    assert [r.v for r in df.select(AP.memory_mib(F.col("m")).alias("v")).collect()] == [
        4096, 512, 2048, 1048576, 1, None, None, 8192]


def test_critical_path_longest_chain(spark):
    def start(job, stages):
        return {"Event": "SparkListenerJobStart", "Job ID": job, "Stage IDs": stages}

    def done(stage, parents, sub, comp, attempt=0):
        return {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": stage, "Stage Attempt ID": attempt,
                "Parent IDs": parents, "Submission Time": sub, "Completion Time": comp}}
    recs = [("a", "d", r) for r in [
        start(1, [0, 1, 2, 3]), done(0, [], 0, 100), done(1, [0], 100, 150), done(2, [0], 100, 400),
        done(3, [1, 2, 9], 400, 410), done(3, [1, 2, 9], 400, 420, 1), start(2, []), start(3, [7])]]
    out = {r.job_id: (r.depth, r.critical_ms) for r in AP.stage_critical_path(events_df(spark, AP.STAGE_INFO_SCHEMA, recs)).collect()}
    assert out == {1: (3, 100 + 300 + 20), 2: (0, 0), 3: (1, 0)}


def test_task_table_keeps_in_flight_app_partitions(spark, tmp_path):
    from logshelf.plans import events as EV
    root = tmp_path / "logs"
    root.mkdir()
    line = json.dumps(task(1, 0, 7, 100)) + "\n"
    (root / "app_a.json._COPYING_").write_text(line)
    (root / "app_b.json").write_text(line)
    table = EV.write_task_table(spark, str(root), str(tmp_path / "table"), "UTC")
    assert sorted(r.app_id for r in table.collect()) == ["app_a.json._COPYING_", "app_b.json"]
