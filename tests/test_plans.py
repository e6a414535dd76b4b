import json

from conftest import write_file
from logshelf.plans import events
from logshelf.sources.table import LogTable


# Event records below are made up for the tests.


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_skewed_stages_parse_only_task_records_and_their_fields(spark, tmp_path):
    root = str(tmp_path / "ev")
    rec = {"Event": "SparkListenerTaskEnd", "Stage ID": 1, "Task Metrics": {"Executor Run Time": 5, "JVM GC Time": 1},
           "Task Info": {"Host": "h"}, "Spark Properties": {"a": "b"}}
    write_file(root, "eventlog_v2_a/events_1_a", json.dumps(rec) + "\n")
    text = plan_text(events.skewed_stages(spark, root, "UTC"))
    details = text[text.index("== Physical Plan =="):]
    assert "StringContains(_line,SparkListenerTaskEnd)" in details  # other records are left out before they are parsed
    assert details.count("from_json(") == 1
    assert "Executor Run Time" in details and "JVM GC Time" not in details and "Spark Properties" not in details
    assert "TakeOrderedAndProject" in text
    partial = text.find("ObjectHashAggregate")
    assert partial != -1 and text.count("ObjectHashAggregate") >= 2


def test_partition_filter_reaches_the_scan(spark, tmp_path):
    root = str(tmp_path / "ev2")
    write_file(root, "a.json", json.dumps({"Event": "X"}) + "\n")
    df = LogTable.create(spark, root, "json", "`Event` STRING", time_zone="UTC").read().filter("dt = '2026-08-29'")
    text = plan_text(df)
    assert "file_modification_time" in text and "DataFilters" in text
