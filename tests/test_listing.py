import os

import duckdb
import pytest

from logshelf.plans import listing as LS
from logshelf.plans import listing_sql as LQ


def _norm(rows):
    return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r)
                   for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LQ.ORACLES))
def test_listing_reports_match_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("log_files", "json_lines", "text_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.execute(LQ.ORACLES[name]).fetchall()
    got = [tuple(r) for r in getattr(LS, name)(spark, folder).collect()]
    assert _norm(got) == _norm(expected)


def test_validate_log_roots(spark, data_dir):
    rows = {r.table_name: (r.valid, r.problem)
            for r in LS.validate_log_roots(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert rows["bad_format"] == (False, "format")
    assert rows["bad_zone"] == (False, "time_zone")
    assert rows["blank_zone"] == (False, "time_zone")
    assert rows["reserved_name"] == (False, "schema")
    assert rows["text_with_schema"] == (False, "schema")
    assert rows["spark_events_p8"] == (True, None)
    assert rows["archive_2025"] == (True, None)


def test_partition_time_zone_uses_each_tables_zone(spark, data_dir):
    df = LS.partition_time_zone(spark, os.path.join(data_dir, "sf0.01"))
    tables = {r.table_name for r in df.select("table_name").distinct().collect()}
    assert "bad_zone" not in tables and "blank_zone" not in tables and "bad_format" not in tables
    assert {"reserved_name", "text_with_schema", "spark_events"} <= tables
    by = {(r.table_name, r.file_id): (r.dt, r.hour) for r in df.collect()}
    for (table, fid), (d, h) in by.items():
        if table == "spark_events_p8":
            assert by[("spark_events_sh", fid)] == (d, h)


def test_header_check_takes_every_kept_file_with_lines(spark, tmp_path):
    names = {1: ("a/1.csv", None), 2: ("a/2.csv", "truncated"), 3: ("a/3.csv.lz4", None), 4: ("a/_4.csv", None)}
    for root, lines in (("gateway-csv", ["no header"]), ("worker-text", ["26/09/01 10:00:00 ERROR X: a", "\tat b"])):
        folder = str(tmp_path / root)  # the lines are made up for the test
        spark.createDataFrame([(i, f"/data/logs/{root}", rel, damage) for i, (rel, damage) in names.items()],
                              "file_id bigint, root_dir string, rel_path string, damage string").selectExpr(
            "*", "timestamp'2026-09-01 10:00:00' AS modified_at").write.parquet(f"{folder}/log_files.parquet")
        spark.createDataFrame([(i, n, v) for i in names for n, v in enumerate(lines, 1)],
                              "file_id bigint, line_no int, value string").write.parquet(f"{folder}/text_lines.parquet")
    found = LS.csv_header_check(spark, str(tmp_path / "gateway-csv")).collect()
    assert {r["rel_path"] for r in found} == {"a/1.csv", "a/2.csv", "a/3.csv.lz4"}
    assert {r["rel_path"] for r in LS.stack_trace_blocks(spark, str(tmp_path / "worker-text")).collect()} == {"a/1.csv"}
