"""Reports on held and idle resources, hosts, runs and queries against brute-force versions. All rows are made up for the tests."""

import datetime as dt
import random
import statistics

import pytest

from logshelf.operators import comparisons as CM

APPS = "app_id string, app_name string, spark_user string, start_time timestamp, end_time timestamp, run_ms bigint"
EXECUTORS = "app_id string, cores int, added_at timestamp, removed_at timestamp"


def at(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_slow_hosts(spark):
    rng = random.Random(3)
    tasks = [("a", s, rng.choice([0, None]), rng.choice(["h1", "h1", "h2", "h3", None][:s + 1]), rng.choice(["Success"] * 9 + ["Killed"]),
              rng.choice([0, None, 7, rng.randrange(300), rng.randrange(2_000_000)])) for s in (rng.randrange(6) for _ in range(900))]
    good = [t for t in tasks if t[4] == "Success" and t[3] is not None and t[5] is not None]
    slowness = {}
    for t in good:
        others = [o[5] for o in good if o[:3] == t[:3] and o[3] != t[3]]
        if others and statistics.median(others):
            slowness.setdefault(t[3], []).append(t[5] / statistics.median(others))
    frame = spark.createDataFrame(tasks, "app_id string, stage_id int, stage_attempt_id int, host string, reason string, run_ms bigint")
    found = {r.host: (r.tasks, r.slowness) for r in CM.slow_hosts(frame).collect()}
    assert found == {h: (len(v), pytest.approx(statistics.median(v))) for h, v in slowness.items()}


def test_settings_between_runs(spark):
    apps = spark.createDataFrame([(i, n, None, at(s), None, 0) for i, n, s in [
        ("r1", "etl", 10), ("r2", "etl", 20), ("r3", "etl", 20), ("r4", "etl", 30), ("r5", "Etl", 40), ("r6", "etl", None), ("r7", None, 50)]], APPS)
    props = [("r1", {"spark.app.id": "1", "m": "1g", "gone": "x"}), ("r2", {"spark.app.id": "2", "m": "2g", "none": None}),
             ("r3", None), ("r4", {"new": "", "m": "2g"}), ("r5", {"m": "9g"}), ("r6", {"m": "9g"}), ("r7", {"m": "9g"})]
    found = CM.settings_between_runs(apps, spark.createDataFrame(props, "app_id string, props map<string,string>"))
    assert sorted(map(tuple, found.collect())) == [
        ("r2", "r1", "gone", "x", None), ("r2", "r1", "m", "1g", "2g"), ("r4", "r2", "new", None, "")]


def test_repeated_query_cost(spark):
    def query(app, execution, plan):
        return app, CM.SQL_EXECUTION_START, execution, plan, None, None, None

    def job(app, number, stages, execution):
        return app, CM.JOB_START, None, None, number, stages, (execution,)

    events = [query("a", 1, "Scan a#12 plan_id=7"), query("a", 2, "Scan a#9 plan_id=81"), query("a", 2, "Scan a#9 plan_id=81"),
              query("b", 1, "Scan a#1 plan_id=1"), query("b", 2, "Scan b#1"), query("b", 3, None), query("b", 4, None),
              job("a", 5, [1, 2], "1"), job("a", 5, [1, 2], "1"), job("a", 6, [2, 3], "2"), job("a", 4, [4], None), job("a", 7, [4], "2"),
              job("b", 1, [1], "no number"), job("b", 2, None, "1")]
    tasks = [("a", 1, 10), ("a", 1, 10), ("a", 2, 100), ("a", 3, 1000), ("a", 3, None), ("a", 4, 7), ("b", 1, 7)]
    found = CM.repeated_query_cost(spark.createDataFrame(events, "app_id string, " + CM.QUERY_COST_SCHEMA),
                                   spark.createDataFrame(tasks, "app_id string, stage_id int, run_ms bigint"))
    assert list(map(tuple, found.collect())) == [("Scan a# plan_id=", 3, 2, 1120)]
