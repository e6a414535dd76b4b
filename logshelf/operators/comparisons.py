"""Comparisons between hosts, between runs of an application and between executions of a query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logshelf.operators.apps import JOB_START, SQL_EXECUTION_START
from logshelf.operators.eventlog import field
from logshelf.operators.usage import running_sums

QUERY_COST_SCHEMA = (
    "`Event` STRING, `executionId` BIGINT, `physicalPlanDescription` STRING, `Job ID` BIGINT, `Stage IDs` ARRAY<INT>, "
    "`Properties` STRUCT<`spark.sql.execution.id`: STRING>"
)
QUERY_COST_EVENTS = [SQL_EXECUTION_START, JOB_START]


def _value_slice(value: str) -> Column:
    """Rises with a number: its count of binary digits and the six digits behind the first, so a slice spans under 2 % of its value."""
    return F.expr(f"CASE WHEN {value} < 1 THEN 0 ELSE length(bin({value})) * 64 + "
                  f"shiftright({value}, greatest(length(bin({value})) - 7, 0)) % 64 END")


def slow_hosts(tasks: DataFrame) -> DataFrame:
    """Hosts by the median of their tasks' run times, each divided by the median of the same stage attempt on all other hosts.

    Only successful tasks with a host and a run time count, and of these only those that another host's tasks can be compared with.

    The median without a host is found by ranks. Of a stage's run times in order, the k-th that isn't the host's own stands at k plus the number of
    own ones that have fewer than k others before them. Ranks come from counts per run time, in slices, so a large stage is shared out.
    """
    stage = F.struct("app_id", "stage_id", "stage_attempt_id").alias("stage")
    counts = tasks.filter((F.col("reason") == "Success") & F.col("host").isNotNull() & F.col("run_ms").isNotNull()).groupBy(
        stage, "host", "run_ms").agg(F.count(F.lit(1)).alias("n"))
    times = counts.groupBy("stage", "run_ms").agg(F.sum("n").alias("same")).withColumn("slice", _value_slice("run_ms")).withColumn(
        "ranks", F.col("same"))
    ranked = running_sums(times, ["stage"], "run_ms", ["ranks"]).withColumn("before", F.col("ranks") - F.col("same"))
    # At most 64 slices for each length of a number.
    slices = ranked.groupBy("stage", "slice").agg(F.max("ranks").alias("last")).groupBy("stage").agg(
        F.max("last").alias("all"), F.sort_array(F.collect_list(F.struct("last", "slice"))).alias("slices"))

    own = Window.partitionBy("stage", "host")
    placed = counts.join(ranked.select("stage", "run_ms", "before"), ["stage", "run_ms"]).join(
        slices.select("stage", "all"), "stage").select(
        "stage", "host", "n", (F.col("all") - F.sum("n").over(own)).alias("others"),
        (F.col("before") - F.sum("n").over(own.orderBy("run_ms")) + F.col("n")).alias("others_before"))
    middles = [F.floor((F.col("others") + 1) / 2), F.floor(F.col("others") / 2) + 1]
    wanted = placed.filter("others > 0").groupBy("stage", "host", "others").agg(*[
        F.coalesce(F.sum(F.when(F.col("others_before") < k, F.col("n"))), F.lit(0)).alias(name)
        for name, k in zip(("low", "high"), middles)])
    ranks = wanted.select("stage", "host", F.explode(F.array(
        F.col("low") + middles[0], F.col("high") + middles[1])).alias("rank"))
    found = ranks.join(slices, "stage").withColumn(
        "slice", F.filter("slices", lambda s: s["last"] >= F.col("rank"))[0]["slice"]).select("stage", "host", "rank", "slice")
    usual = found.join(ranked, ["stage", "slice"]).filter("before < rank AND rank <= ranks").groupBy("stage", "host").agg(
        F.avg("run_ms").alias("usual_ms"))
    slowness = counts.join(usual.filter("usual_ms != 0"), ["stage", "host"]).withColumn("slowness", F.col("run_ms") / F.col("usual_ms"))
    return slowness.groupBy("host").agg(F.sum("n").alias("tasks"), F.percentile("slowness", 0.5, F.col("n")).alias("slowness"))


def settings_between_runs(apps: DataFrame, environments: DataFrame) -> DataFrame:
    """Settings whose value differs from the one in the application's previous run.

    ``apps`` has ``app_id``, ``app_name`` and ``start_time``, ``environments`` the settings ``props`` of each ``app_id``. Runs without a name, a
    start or known settings don't count as runs. A setting that is missing equals one that is null. The application's own id always differs and is
    left out.
    """
    known = environments.filter(F.col("props").isNotNull())
    runs = apps.filter(F.col("app_name").isNotNull() & F.col("start_time").isNotNull()).join(known.select("app_id"), "app_id")
    order = Window.partitionBy("app_name").orderBy("start_time", "app_id")
    pairs = runs.select("app_id", F.lag("app_id").over(order).alias("previous_app_id")).filter("previous_app_id IS NOT NULL")
    both = pairs.join(known, "app_id").join(known.select(F.col("app_id").alias("previous_app_id"), F.col("props").alias("old")), "previous_app_id")
    names = F.array_union(F.map_keys("props"), F.map_keys("old"))
    return both.select("app_id", "previous_app_id", "props", "old", F.explode(names).alias("setting")).select(
        "app_id", "previous_app_id", "setting", F.col("old")[F.col("setting")].alias("old_value"),
        F.col("props")[F.col("setting")].alias("new_value")).filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value")) & (F.col("setting") != "spark.app.id"))


def repeated_query_cost(events: DataFrame, tasks: DataFrame) -> DataFrame:
    """Query plans that were executed more than once, with the run time of all their tasks.

    Plans are equal if they differ only in the numbers of columns and plan nodes, which change in every run. A stage that several jobs list
    belongs to the first of them, so its tasks count once.
    """
    event = F.col("Event")
    plan = F.regexp_replace(F.first("physicalPlanDescription", ignorenulls=True), r"(#|plan_id=)[0-9]+", "$1")
    executions = events.filter(event == SQL_EXECUTION_START).groupBy("app_id", F.col("executionId").alias("execution_id")).agg(
        plan.alias("plan")).filter("plan IS NOT NULL")
    execution = F.col("Properties")["spark.sql.execution.id"].try_cast("bigint")
    stages = events.filter((event == JOB_START) & field("Job ID").isNotNull()).select(
        "app_id", F.explode("`Stage IDs`").alias("stage_id"), F.struct(field("Job ID").alias("job_id"), execution.alias("execution_id")).alias("job"))
    owners = stages.groupBy("app_id", "stage_id").agg(F.min("job")["execution_id"].alias("execution_id"))
    cost = tasks.groupBy("app_id", "stage_id").agg(F.sum("run_ms").alias("run_ms")).join(owners, ["app_id", "stage_id"]).groupBy(
        "app_id", "execution_id").agg(F.sum("run_ms").alias("run_ms"))
    return executions.join(cost, ["app_id", "execution_id"], "left").groupBy("plan").agg(
        F.count(F.lit(1)).alias("executions"), F.countDistinct("app_id").alias("apps"),
        F.coalesce(F.sum("run_ms"), F.lit(0)).alias("run_ms")).filter("executions > 1")
