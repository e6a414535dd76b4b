"""Capacity and failure reports against brute-force versions. All rows are made up for the tests."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from logshelf.operators import capacity as CP

DAY = 86_400_000


def test_peak_running_tasks(spark):
    rng = random.Random(2)
    spans = [(s, s + rng.choice([0, 1, 50, 700_000, DAY, 3 * DAY]) - rng.choice([0, 0, 5])) for s in
             (rng.randrange(20_000 * DAY, 20_009 * DAY) // rng.choice([1, 100_000]) * 1 for _ in range(300))]
    spans = [s for s in spans if s[0] > 19_999 * DAY] + [(20_020 * DAY - 5, 20_022 * DAY), (None, 5), (7, None)]
    real = [s for s in spans if None not in s and s[1] > s[0]]
    best = {}
    for t in sorted({x for s in real for x in s} | {d * DAY for d in range(20_000, 20_030)}):
        n = sum(a <= t < b for a, b in real)
        if n > best.get(t // DAY, (0, 0))[0]:
            best[t // DAY] = (n, t)
    tasks = spark.createDataFrame(spans, "launch_time bigint, finish_time bigint")
    found = CP.peak_running_tasks(tasks).select("day", "peak_tasks", F.unix_millis("peak_at")).collect()
    assert sorted(map(tuple, found)) == sorted((dt.date(1970, 1, 1) + dt.timedelta(d), n, t) for d, (n, t) in best.items())


def test_recurring_app_slowdowns(spark):
    rng, base = random.Random(8), dt.datetime(2026, 9, 1)
    runs = []
    for i in range(400):
        start = base + dt.timedelta(minutes=rng.randrange(300))
        runs.append((f"app_{i}", rng.choice(["etl", "etl", "Etl", "report"]), start, start + dt.timedelta(seconds=rng.choice([0, 5, 60, 61]))))
    odd = [("x", None, base, base), ("y", "etl", None, base), ("z", "etl", base, base - dt.timedelta(seconds=1))]
    want = []
    for app, name, start, end in runs:
        earlier = [(e - s).total_seconds() * 1000 for _, n, s, e in runs if n == name and s < start]
        usual, took = statistics.median(earlier) if earlier else None, int((end - start).total_seconds() * 1000)
        want.append((app, name, start, took, len(earlier), usual, took / usual if usual else None))
    apps = spark.createDataFrame(runs + odd, "app_id string, app_name string, start_time timestamp, end_time timestamp")
    assert sorted(map(tuple, CP.recurring_app_slowdowns(apps).collect())) == sorted(want)
