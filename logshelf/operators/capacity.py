"""How many tasks a cluster runs at once, and how long recurring applications take."""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's code with its pandas functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY_MS = 86_400_000
_SLICE_MS = 600_000


def _day(instant: Column) -> Column:
    return F.floor(instant / _DAY_MS)


def peak_running_tasks(tasks: DataFrame) -> DataFrame:
    """The largest number of tasks running at once on each UTC day, and the first instant at which they do.

    ``tasks`` has ``launch_time`` and ``finish_time`` in epoch milliseconds; a task runs from its launch up to, not including,
    its finish. Starts and ends are added up per instant and counted within ten-minute slices. Only the totals
    of the slices are carried along the whole timeline, so no task of the job holds more than one slice.
    """
    runs = tasks.filter(F.col("finish_time") > F.col("launch_time"))
    # Midnights at which a task is running are instants too, as a day may begin with its peak.
    last_day = _day(F.col("finish_time") - 1)
    midnights = runs.filter(_day(F.col("launch_time")) < last_day).select(
        F.explode(F.sequence(_day(F.col("launch_time")) + 1, last_day)).alias("day")).distinct().select(
        (F.col("day") * _DAY_MS).alias("at"), F.lit(0).alias("change"))
    changes = runs.select(F.explode(F.array(
        F.struct(F.col("launch_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("finish_time").alias("at"), F.lit(-1).alias("change")))).alias("e")).select("e.*")
    instants = changes.union(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn(
        "slice", F.floor(F.col("at") / _SLICE_MS))
    totals = instants.groupBy("slice").agg(F.sum("change").alias("total"))
    before = totals.select("slice", (F.sum("total").over(Window.orderBy("slice")) - F.col("total")).alias("before"))
    running = F.sum("change").over(Window.partitionBy("slice").orderBy("at")) + F.col("before")
    counted = instants.join(before, "slice").select("at", running.alias("running")).filter("running > 0")
    best = counted.groupBy(_day(F.col("at")).cast("int").alias("day")).agg(
        F.max(F.struct("running", (-F.col("at")).alias("earlier"))).alias("peak"))
    return best.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"),
                       F.col("peak.running").alias("peak_tasks"), F.timestamp_millis(-F.col("peak.earlier")).alias("peak_at"))


class RunningMedian:
    """Exact median of the numbers added so far: the lower half in one heap, the upper half in another."""

    def __init__(self):
        self.lower: list[int] = []
        self.upper: list[int] = []

    def add(self, value: int) -> None:
        heapq.heappush(self.upper, -heapq.heappushpop(self.lower, -value))
        if len(self.upper) > len(self.lower):
            heapq.heappush(self.lower, -heapq.heappop(self.upper))

    def value(self) -> float | None:
        if not self.lower:
            return None
        middle = -self.lower[0]
        return float(middle) if len(self.lower) > len(self.upper) else (middle + self.upper[0]) / 2


def _compare_with_earlier(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the number and median duration of earlier runs to runs sorted by application name and start."""
    name, start, median, waiting, n = None, None, RunningMedian(), [], 0
    for frame in frames:
        counts, usual = [], []
        for own_name, own_start, duration in zip(frame["app_name"], frame["start_us"], frame["duration_ms"]):
            if own_name != name:
                name, start, median, waiting, n = own_name, own_start, RunningMedian(), [], 0
            elif own_start != start:  # runs that start together aren't earlier than each other
                for value in waiting:
                    median.add(value)
                start, n, waiting = own_start, n + len(waiting), []
            waiting.append(duration)
            counts.append(n)
            usual.append(median.value())
        yield frame.assign(previous_runs=pd.Series(counts, index=frame.index, dtype="int64"),
                           usual_ms=pd.Series(usual, index=frame.index, dtype="float64"))


def recurring_app_slowdowns(apps: DataFrame) -> DataFrame:
    """Every run of an application compared with the exact median duration of its earlier runs.

    ``apps`` has ``app_id``, ``app_name``, ``start_time`` and ``end_time``. Runs stream past in order, sorted by Spark, and
    a task keeps one number for each earlier run of the application it is at. Runs without a name or a time, or that end
    before they start, are left out.
    """
    duration = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1000)
    runs = apps.filter((F.col("end_time") >= F.col("start_time")) & F.col("app_name").isNotNull()).select(
        "app_id", "app_name", F.unix_micros("start_time").alias("start_us"), duration.cast("bigint").alias("duration_ms"))
    ordered = runs.repartition("app_name").sortWithinPartitions("app_name", "start_us", "app_id")
    compared = ordered.mapInPandas(
        _compare_with_earlier, "app_id string, app_name string, start_us bigint, duration_ms bigint, previous_runs bigint, usual_ms double")
    known = F.when(~F.isnan("usual_ms"), F.col("usual_ms"))
    return compared.select("app_id", "app_name", F.timestamp_micros("start_us").alias("start_time"), "duration_ms", "previous_runs",
                           known.alias("usual_ms"), F.when(known != 0, F.col("duration_ms") / known).alias("slowdown"))
