import json
import os

import zstandard

from conftest import write_file
from logshelf.streaming import ingest as IN

# Event logs below are made up for the tests.
T0 = 1_788_000_000_000
HOUR = 3_600_000


def te(stage, tid, finish, rt):
    return json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0,
                       "Task Info": {"Task ID": tid, "Finish Time": finish}, "Task End Reason": {"Reason": "Success"},
                       "Task Metrics": {"Executor Run Time": rt}})


def failed(job):
    return json.dumps({"Event": "SparkListenerJobEnd", "Job ID": job,
                       "Job Result": {"Result": "JobFailed", "Exception": {"Message": f"job {job} failed\ntrace"}}})


def tree(root):
    for i in range(6):
        # the last file carries a task that finished in the first hour: a late record
        late = te(9, 900, T0 + 60_000, 7) if i == 5 else ""
        body = "\n".join([te(i, i * 10 + k, T0 + i * HOUR // 2 + k, 100 + k) for k in range(3)] + [failed(i % 2)] + [late])
        write_file(root, f"eventlog_v2_app/events_{i + 1}_app", body + "\n", T0 + i * HOUR)
    write_file(root, "eventlog_v2_app/appstatus_app", failed(7) + "\n", T0)


def test_ingest_resumes_and_skips_touched_files(spark, tmp_path):
    root = str(tmp_path / "logs")
    tree(root)
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    IN.start_ingest(spark, root, target, ckpt, "UTC", files_per_batch=2).awaitTermination()
    first = sorted(tuple(r) for r in IN.ingested_task_table(spark, target).collect())
    path = os.path.join(root, "eventlog_v2_app/events_1_app")
    os.utime(path, ns=((T0 + 50 * HOUR) * 1_000_000,) * 2)
    write_file(root, "eventlog_v2_app/events_9_app", te(42, 4242, T0, 1) + "\n", T0 + 60 * HOUR)
    IN.start_ingest(spark, root, target, ckpt, "UTC", files_per_batch=2).awaitTermination()
    second = sorted(tuple(r) for r in IN.ingested_task_table(spark, target).collect())
    assert len(second) == len(first) + 1
    assert set(first) <= set(second)
