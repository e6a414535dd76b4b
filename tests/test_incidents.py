"""Errors of several kinds of logs per hour. All rows are made up for the tests."""

import datetime as dt

from logshelf.operators import incidents as IN

HOUR = 3_600_000
DAY = 20_697 * 24 * HOUR  # 1 September 2026


def test_incident_timeline(spark):
    events = spark.createDataFrame([
        ("app", IN.JOB_END, 1, DAY + 10 * HOUR + 5, ("JobFailed",)), ("app", IN.JOB_END, 1, DAY + 11 * HOUR, ("JobFailed",)),
        ("app", IN.JOB_END, 2, None, ("JobFailed",)), ("app", IN.JOB_END, 3, DAY + 10 * HOUR, ("JobSucceeded",))], "app_id string, " + IN.INCIDENT_SCHEMA)
    lines = spark.createDataFrame([("app", f"26/09/01 {v}") for v in (
        "10:59:59 ERROR A: x", "10:00:00 FATAL A: x", "10:00:00 WARN A: x", "12:00:00 ERROR A: x", "99:00:00 ERROR A: x")] + [("b", None)],
        "app_id string, value string")
    services = spark.createDataFrame([("svc", "2026-09-01T10:30:00Z", " Error "), ("svc", "2026-09-01T11:30:00Z", "info"), ("svc", "soon", "error")],
                                     "app_id string, ts string, level string")
    requests = spark.createDataFrame([("gw", "2026-09-01T10:30:00Z", s) for s in ("500", "599", "600", "-", None)] + [("gw", None, "500")],
                                     "app_id string, ts string, status string")
    found = IN.incident_timeline({
        "failed_jobs": IN.failed_job_hours(events), "worker_errors": IN.log4j_error_hours(lines), "container_errors": IN.log4j_error_hours(lines.limit(0)),
        "service_errors": IN.service_error_hours(services), "gateway_errors": IN.gateway_error_hours(requests)})
    assert sorted(map(tuple, found.collect())) == [
        (dt.datetime(2026, 9, 1, 10), 1, 2, 0, 1, 2, 3), (dt.datetime(2026, 9, 1, 12), 0, 1, 0, 0, 0, 1)]
