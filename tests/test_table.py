import gzip
import json
import os

import pytest
import zstandard
from pyspark.sql import functions as F

from conftest import write_file
from logshelf.sources.schema import LogTableError
from logshelf.sources.table import LogTable

HOUR = 3_600_000
T0 = 1_788_000_000_000  # 2026-08-29T10:40:00Z
# Log files below, malformed lines and junk bytes included, are made up for the tests.


def ev(kind, **fields):
    return json.dumps({"Event": kind, **fields})


@pytest.fixture()
def event_root(tmp_path):
    root = tmp_path / "events"
    # flat file, rolling directory with decoys, nested app directory
    write_file(root, "app_a.gz", gzip.compress((ev("A", n=1) + "\n\n" + ev("A", n=2) + "\n").encode()), T0)
    write_file(root, "eventlog_v2_app_b/events_1_app_b", ev("B", n=3) + "\nnot json\n", T0 + HOUR)
    write_file(root, "eventlog_v2_app_b/events_2_app_b.compact", ev("B", n=3) + "\n", T0 + 2 * HOUR)
    write_file(root, "eventlog_v2_app_b/appstatus_app_b", ev("DECOY") + "\n", T0)
    write_file(root, "eventlog_v2_app_b/events_3_app_b.inprogress", ev("DECOY") + "\n", T0)
    write_file(root, "_tmp/app_c", ev("DECOY") + "\n", T0)
    write_file(root, ".hidden/app_d", ev("DECOY") + "\n", T0)
    write_file(root, "app d+e/2026/part-0.json", ev("D", n=4) + "\n", T0 + 3 * HOUR)
    write_file(root, "app_f.json._COPYING_", ev("F", n=5) + "\n   \n", T0 + 4 * HOUR)
    return str(root)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_json_scan_keep_rule_and_partitions(spark, event_root):
    t = LogTable.create(spark, event_root, "JSON", "`Event` STRING, n INT", time_zone="UTC")
    df = t.read()
    assert df.columns == ["Event", "n", "dt", "hour", "app_id"]
    got = rows(df, "app_id", "Event", "n", "hour")
    assert got == sorted([
        ("app_a", "A", 1, "10"), ("app_a", "A", 2, "10"),
        ("app_b", "B", 3, "11"), ("app_b", None, None, "11"), ("app_b", "B", 3, "12"),
        ("app d+e", "D", 4, "13"), ("app_f.json._COPYING_", "F", 5, "14"),
    ], key=repr)
    assert {r.dt for r in df.collect()} == {"2026-08-29"}


def files_read(df):
    """Number of files the file scans of a not yet executed ``df`` opened (numFiles metric)."""
    df.collect()
    total, stack = 0, [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        if "QueryStage" in name:
            stack.append(node.plan())
            continue
        if name.startswith("Scan") and node.metrics().contains("numFiles"):
            total += int(node.metrics().apply("numFiles").value())
        kids = node.children()
        stack.extend(kids.apply(i) for i in range(kids.size()))
    return total


def test_filters_on_partitions_prune_files(spark, event_root):
    t = LogTable.create(spark, event_root, "json", "`Event` STRING", time_zone="UTC")
    everything = t.read()
    # four kept files on the scan route (the in-flight copy is read whole); decoys are never opened
    assert files_read(everything) == 4
    def pruned():
        return t.read().filter((F.col("app_id") == "app_b") & (F.col("hour") == "12"))
    assert rows(pruned(), "Event") == [("B",)]
    assert files_read(pruned()) == 1
    assert files_read(t.read().filter(F.col("dt") > "2026-08-29")) == 0


def test_apps_narrow_listing(spark, event_root):
    t = LogTable.create(spark, event_root, "json", "`Event` STRING", time_zone="UTC")
    df = t.read(apps=F.col("app_id").startswith("app_a"))
    assert rows(df, "app_id") == [("app_a",), ("app_a",)]
    assert t.read(apps=["nope"]).count() == 0


def test_default_schema_reads_value_field(spark, tmp_path):
    root = str(tmp_path / "svc")
    write_file(root, "s.json", '{"value": "x"}\n{"Value": "y"}\n{"value": 5}\n{broken\n', T0)
    df = LogTable.create(spark, root, "json").read()
    assert df.columns == ["value", "dt", "hour", "app_id"]
    assert sorted(r.value or "" for r in df.collect()) == ["", "", "5", "x"]


def test_text_and_wholetext(spark, tmp_path):
    root = str(tmp_path / "txt")
    write_file(root, "c1/stderr", "a  \r\n\n\tat x\r\nlast\n", T0)
    write_file(root, "c1/stderr.gz", gzip.compress("g1\ng2\n".encode()), T0)
    lines = LogTable.create(spark, root, "text").read()
    assert sorted(r.value for r in lines.collect()) == sorted(["a  ", "", "\tat x", "last", "g1", "g2"])
    whole = LogTable.create(spark, root, "text", options={"wholetext": "true"}).read()
    assert sorted(r.value for r in whole.collect()) == sorted(["a  \r\n\n\tat x\r\nlast\n", "g1\ng2\n"])


def test_lineage_columns(spark, tmp_path):
    root = str(tmp_path / "lin")
    path = write_file(root, "app/x.log", "l1\nl2\n", T0)
    df = LogTable.create(spark, root, "text").read(lineage=True)
    got = {(r.source_path, r.block_start, r.block_length) for r in df.collect()}
    assert got == {("app/x.log", 0, os.path.getsize(path))}


def test_csv_header_per_file_and_dropmalformed(spark, tmp_path):
    root = str(tmp_path / "csv")
    write_file(root, "gw/a.csv", "h1,h2,h3\n1,x,2.5\n-,y,3\n4,z\n", T0)
    write_file(root, "gw/b.csv", "5,w,1.0\n6,\"q,r\",2\n", T0)
    plain = LogTable.create(spark, root, "csv", "a STRING, b STRING, c STRING", options={"header": "true"}).read()
    assert rows(plain, "a", "b", "c") == sorted([("1", "x", "2.5"), ("-", "y", "3"), ("4", "z", None),
                                                 ("6", "q,r", "2")], key=repr)
    typed = LogTable.create(spark, root, "csv", "a INT, b STRING, c DOUBLE",
                            options={"header": "true", "mode": "DROPMALFORMED"}).read()
    assert rows(typed.select("a"), "a") == [(1,), (6,)]
    assert rows(typed, "a", "b", "c") == [(1, "x", 2.5), (6, "q,r", 2.0)]


def test_large_zstd_files_are_read_whole(spark, tmp_path):
    root = str(tmp_path / "z")
    lines = [json.dumps({"Event": "E", "i": i, "pad": "x" * 200}) for i in range(20000)]
    cctx = zstandard.ZstdCompressor(level=1)
    frames = b"".join(cctx.compress(("\n".join(lines[i:i + 50]) + "\n").encode()) for i in range(0, len(lines), 50))
    write_file(root, "eventlog_v2_big/events_1_big.zstd", frames, T0)
    write_file(root, "small.json", json.dumps({"Event": "S", "i": -1}) + "\n", T0)
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    saved = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], str(64 * 1024))
    spark.conf.set(keys[1], str(64 * 1024))
    try:
        assert os.path.getsize(os.path.join(root, "eventlog_v2_big/events_1_big.zstd")) > 64 * 1024
        df = LogTable.create(spark, root, "json", "`Event` STRING, i INT").read()
        got = [r.i for r in df.collect()]
        assert sorted(got) == list(range(-1, 20000))
        inferred = LogTable.create(spark, root, "json", infer_schema=True).data_schema
        assert {"Event", "i", "pad"} <= set(inferred.fieldNames())
    finally:
        for k, v in zip(keys, saved):
            spark.conf.set(k, v)


def test_empty_and_missing_roots(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    for root in (str(empty), str(tmp_path / "missing")):
        df = LogTable.create(spark, root, "json", infer_schema=True, time_zone="UTC").read()
        assert df.columns == ["value", "dt", "hour", "app_id"] and df.count() == 0
    with pytest.raises(ValueError):
        LogTable.create(spark, str(tmp_path / "missing"), "json", time_zone="")


def test_rejected_descriptions(spark, tmp_path):
    with pytest.raises(LogTableError):
        LogTable.create(spark, str(tmp_path), "parquet")
    with pytest.raises(LogTableError):
        LogTable.create(spark, str(tmp_path), "json", "`Event` STRING, `DT` STRING")
    with pytest.raises(LogTableError):
        LogTable.create(spark, str(tmp_path), "text", "value STRING")
    with pytest.raises(LogTableError):
        LogTable.create(spark, str(tmp_path), "tfile", "value STRING")
    t = LogTable.create(spark, str(tmp_path), "json", "`Event` STRING")
    with pytest.raises(LogTableError):
        t.read(fileFormat="csv")
    t.read(fileFormat="JSON")
    t.read(schema="Event string")
    with pytest.raises(LogTableError):
        t.read(schema="Event INT")


def test_schema_switch_keeps_earlier_results(spark, event_root):
    t = LogTable.create(spark, event_root, "json", "`Event` STRING", time_zone="UTC")
    before = t.read()
    switched = t.with_schema("`Event` STRING, n BIGINT")
    assert switched.read().columns[:2] == ["Event", "n"]
    assert before.columns[0] == "Event" and "n" not in before.columns
    assert t.with_schema("   ").read().columns[0] == "value"
    assert switched.with_schema(None).read().columns == before.columns


def test_inference_sample_is_capped(spark, tmp_path):
    root = str(tmp_path / "many")
    for i in range(101):
        write_file(root, f"app_{i:03d}.json", json.dumps({f"f{i:03d}": i}) + "\n", T0)
    t = LogTable.create(spark, root, "json", infer_schema=True)
    assert len(t.data_schema.fields) == 100
    assert t.read().count() == 101
    every = LogTable.create(spark, root, "json", infer_schema=True, inference_files=1000)
    assert len(every.data_schema.fields) == 101


def test_inference_rejects_reserved_fields(spark, tmp_path):
    root = str(tmp_path / "clash")
    write_file(root, "a.json", '{"app_id": 1, "Hour": 2, "x": 3}\n', T0)
    with pytest.raises(LogTableError, match="app_id.*Hour|Hour.*app_id"):
        LogTable.create(spark, root, "json", infer_schema=True).read()


def test_partitions_listing_and_spec(spark, event_root):
    t = LogTable.create(spark, event_root, "json", time_zone="UTC")
    parts = [r.partition for r in t.partitions().collect()]
    assert parts == sorted(parts) and "dt=2026-08-29/hour=11/app_id=app_b" in parts
    assert [r.partition for r in t.partitions(app_id="app_a").collect()] == ["dt=2026-08-29/hour=10/app_id=app_a"]
    assert t.partitions(app_id=None).count() == 0
    with pytest.raises(LogTableError):
        t.partitions(day="x")
    with pytest.raises(LogTableError):
        t.partitions([("dt", "a"), ("dt", "b")])


def test_register_makes_read_only_view(spark, event_root):
    LogTable.create(spark, event_root, "json", "`Event` STRING", time_zone="UTC").register("Test_Events")
    n = spark.sql("SELECT count(*) AS n FROM test_events WHERE app_id = 'app_b'").first().n
    assert n == 3
    with pytest.raises(Exception):
        spark.sql("INSERT INTO test_events VALUES ('x', 'd', 'h', 'a')")


def test_spark_framed_codec_files_fail_clearly_or_are_skipped(spark, tmp_path):
    root = str(tmp_path / "framed")
    # made-up bytes in Spark's LZ4 block framing: Hadoop's LZ4 codec cannot read them
    write_file(root, "app_x.lz4", b"LZ4Block" + bytes([0x15]) + b"\x05\x00\x00\x00" * 3 + b"hello", T0)
    write_file(root, "app_y.json", ev("Y") + "\n", T0)
    t = LogTable.create(spark, root, "json", "`Event` STRING", time_zone="UTC")
    with pytest.raises(Exception, match="Spark-framed"):
        t.read().collect()
    assert rows(t.read(ignoreCorruptFiles="true"), "Event") == [("Y",)]
    assert files_read(t.read(ignoreCorruptFiles="true")) == 1


def test_apps_predicate_loads_only_matching_entries(spark, event_root):
    t = LogTable.create(spark, event_root, "json", "`Event` STRING", time_zone="UTC")
    chosen = (F.col("app_id") == "app_b") | F.col("app_id").startswith("app d")
    entries = sorted(t._selected_entries(chosen))
    assert entries == ["app d+e", "eventlog_v2_app_b"]
    df = t.read(apps=chosen)
    from urllib.parse import unquote
    listed = sorted({unquote(p).split("/events/")[1].split("/")[0] for p in df.inputFiles()})
    assert listed == ["app d+e", "eventlog_v2_app_b"]
    assert sorted(r.app_id for r in df.select("app_id").distinct().collect()) == ["app d+e", "app_b"]


def test_multiline_json_and_hadoop_option_prefix(spark, tmp_path):
    from logshelf.sources.table import _lower_keys
    root = str(tmp_path / "ml")
    write_file(root, "svc.json", '{\n  "ts": "2026-09-01T00:00:00Z",\n  "level": "INFO",\n  "value": "pretty"\n}\n', T0)
    t = LogTable.create(spark, root, "json", "`ts` STRING, `level` STRING, `value` STRING",
                        options={"multiLine": "true"})
    assert rows(t.read(), "level", "value") == [("INFO", "pretty")]
    per_line = LogTable.create(spark, root, "json", "`ts` STRING, `level` STRING, `value` STRING").read()
    assert per_line.count() == 5 and per_line.filter("value IS NOT NULL").count() == 0
    assert _lower_keys({"hadoop.fs.s3a.endpoint": "x", "MultiLine": True}) == {"fs.s3a.endpoint": "x", "multiline": "true"}


def test_zstd_file_over_split_size_under_default_settings(spark, tmp_path):
    import random
    root = str(tmp_path / "bigz")
    rng = random.Random(11)
    lines = [json.dumps({"Event": "E", "i": i, "pad": "".join("%032x" % rng.getrandbits(128) for _ in range(4))})
             for i in range(80000)]
    cctx = zstandard.ZstdCompressor(level=1)
    frames = b"".join(cctx.compress(("\n".join(lines[i:i + 50]) + "\n").encode()) for i in range(0, len(lines), 50))
    path = write_file(root, "eventlog_v2_big/events_1_big.zstd", frames, T0)
    assert os.path.getsize(path) > 4 * 1024 * 1024
    df = LogTable.create(spark, root, "json", "`Event` STRING, i INT").read()
    got = df.groupBy().agg({"i": "count"}).first()[0], df.select("i").distinct().count()
    assert got == (80000, 80000)


def test_csv_inference_takes_names_from_headers(spark, tmp_path):
    root = str(tmp_path / "csvinf")
    write_file(root, "gw1/requests.csv", "ts,client,latency_ms\nt1,edge-7,12.5\nt2,edge-9,3\n", T0)
    write_file(root, "gw2/requests.csv", "ts,client,latency_ms\nt3,edge-7,8\n", T0)
    write_file(root, "gw2/late.csv._COPYING_", "ts,client,latency_ms\nt4,edge-1,9.5\n", T0)
    t = LogTable.create(spark, root, "csv", infer_schema=True, options={"header": "true"})
    assert [(f.name, f.dataType.simpleString()) for f in t.data_schema.fields] == [
        ("ts", "string"), ("client", "string"), ("latency_ms", "double")]
    assert rows(t.read(), "ts", "client", "latency_ms", "app_id") == [
        ("t1", "edge-7", 12.5, "gw1"), ("t2", "edge-9", 3.0, "gw1"), ("t3", "edge-7", 8.0, "gw2"), ("t4", "edge-1", 9.5, "gw2")]


def test_inferred_types_widen_across_routes(spark, tmp_path):
    root = str(tmp_path / "widen")
    write_file(root, "a.log", '{"code": 1, "size": 2}\n', T0)
    write_file(root, "b.log._COPYING_", '{"code": "x", "size": 2.5}\n', T0)
    t = LogTable.create(spark, root, "json", infer_schema=True)
    assert rows(t.read(), "code", "size") == [("1", 2.0), ("x", 2.5)]


def test_malformed_csv_lines_of_in_flight_copies_are_dropped(spark, tmp_path):
    root = str(tmp_path / "drop")
    write_file(root, "a.csv._COPYING_", "1,x\nno number,y\n2\n3,z\n", T0)
    t = LogTable.create(spark, root, "csv", "`n` INT, `s` STRING", options={"mode": "DROPMALFORMED"})
    assert rows(t.read(), "n", "s") == [(1, "x"), (3, "z")]


def test_a_lone_carriage_return_is_part_of_a_text_line(spark, tmp_path):
    root = str(tmp_path / "cr")
    for name in ("a.log", "b.log._COPYING_"):
        write_file(root, name, "one\rtwo\r\nthree\n", T0)
    assert rows(LogTable.create(spark, root, "text").read(), "value") == [("one\rtwo",), ("one\rtwo",), ("three",), ("three",)]


def test_only_lines_of_one_json_object_are_valid(spark):
    from logshelf.operators.records import is_json_object
    # Lines made up for the test; all but the first two are malformed on purpose.
    lines = ['{"a":1}', ' {"a":{"b":[1]},"a":2} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '[{"a":1}]', '{"a":', '7',
             '{"a":1}],"z":1}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    assert [r.i for r in df.filter(is_json_object(df["v"])).orderBy("i").collect()] == [0, 1]


def test_a_scan_takes_only_lines_of_one_json_object(spark, tmp_path):
    import zstandard as zstd
    root = str(tmp_path / "objects")
    # Lines made up for the test; all but the first two are malformed on purpose.
    lines = ['{"a":1}', ' {"a":{"b":[1]},"a":2} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '[{"a":1},{"a":1}]', '{"a":',
             '7', '{"a":1}],"mark":1}', "", " "]
    body = "\n".join(lines)
    for name, data in (("a", body), ("b._COPYING_", body), ("c.zstd", zstd.compress(body.encode()))):
        write_file(root, name, data, T0)
    t = LogTable.create(spark, root, "json", "a INT")
    assert sorted((r["a"] or 0) for r in t.read().collect()) == [0] * 21 + [1] * 3 + [2] * 3
    assert t.read(containing=["junk", '{"b"']).count() == 12
    assert t.read().filter("a > 0").count() == 6


def test_whole_file_lines_match_the_line_reader(spark):
    from pyspark.sql import functions as F

    from logshelf.sources.wholefile import content_lines
    cases = ["a\n\n", "a\r\nb", "", "\n", "a\rb\n", "x\n\n\ny"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    got = [r.lines for r in df.select(content_lines(F.col("c")).alias("lines")).collect()]
    assert got == [["a", ""], ["a", "b"], [], [""], ["a", "b"], ["x", "", "", "y"]]


def test_zstd_files_of_any_size_follow_the_parser_mode(spark, tmp_path):
    root = str(tmp_path / "zcsv")
    # Made-up rows, malformed ones included.
    body = b"".join(zstandard.compress(part) for part in (b"1,x\nno number,y\n", b"2\n3,z\n"))
    write_file(root, "a.csv.zstd", body, T0)
    t = LogTable.create(spark, root, "csv", "`n` INT, `s` STRING", options={"mode": "DROPMALFORMED"})
    assert rows(t.read(), "n", "s") == [(1, "x"), (3, "z")]


def test_unreadable_files_of_other_applications_do_not_matter(spark, tmp_path):
    root = str(tmp_path / "framed")
    write_file(root, "app_x.lz4", b"LZ4Block made-up bytes", T0)
    write_file(root, "app_y", ev("Y") + "\n", T0)
    t = LogTable.create(spark, root, "json", "`Event` STRING", time_zone="UTC")
    assert rows(t.read().filter(F.col("app_id") == "app_y"), "Event") == [("Y",)]
    with pytest.raises(Exception, match="Spark-framed"):
        t.read().count()


def test_zstd_logs_are_read_line_by_line(spark, tmp_path):
    lines = [json.dumps({"Event": "E", "Job ID": i}) for i in range(3000)]
    frames = b"".join(zstandard.compress(("\n".join(lines[i:i + 50]) + "\n").encode()) for i in range(0, 3000, 50))
    write_file(tmp_path, "eventlog_v2_app/events_1_app.zstd", frames)
    read = LogTable.create(spark, str(tmp_path), "json", "`Job ID` BIGINT", False, "UTC").read()
    assert sorted(r["Job ID"] for r in read.collect()) == list(range(3000))
    assert "wholetext" not in read._jdf.queryExecution().toString().lower() and "content" not in read._jdf.queryExecution().toString()
