import os

import pytest
from pyspark.sql import functions as F

from conftest import write_file
from logshelf.sources.table import LogTable
from logshelf.sources.tfile import TFileError, decode_entries

# Entries and the junk file below are made up for the tests.
VALUES = [b"", b" ", b"\t\n  ", b"LogType:stdout\nLogLength:5\nLogContents:\nhello\n",
          ("x" * 150_000).encode(), "café ☃".encode(), b"bad \xff\xfe utf8"]


def hadoop_tfile(spark, path, codec, entries):
    """Write a TFile with Hadoop's own writer through the JVM."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path("file://" + path)
    out = p.getFileSystem(conf).create(p)
    writer = jvm.org.apache.hadoop.io.file.tfile.TFile.Writer(out, 64 * 1024, codec, None, conf)
    for k, v in entries:
        writer.append(bytearray(k), bytearray(v))
    writer.close()
    out.close()


@pytest.mark.parametrize("codec", ["none", "gz"])
def test_decoder_reads_hadoop_written_files(spark, tmp_path, codec):
    path = str(tmp_path / f"t_{codec}")
    entries = [(f"container_{i}".encode(), v) for i, v in enumerate(VALUES)]
    hadoop_tfile(spark, path, codec, entries)
    with open(path, "rb") as f:
        assert decode_entries(f.read()) == entries


def test_decoder_rejects_junk():
    with pytest.raises(TFileError):
        decode_entries(b"not a tfile at all" * 4)


def test_tfile_table_rows_and_corrupt_files(spark, tmp_path):
    root = tmp_path / "yarn"
    os.makedirs(root / "application_1_0001")
    hadoop_tfile(spark, str(root / "application_1_0001" / "host_1"), "gz", [(b"k%d" % i, v) for i, v in enumerate(VALUES)])
    os.utime(root / "application_1_0001" / "host_1", ns=(1_788_000_000_000_000_000,) * 2)
    write_file(root, "application_1_0001/host_2", b"\x00junk bytes, not a TFile\x00", 1_788_000_000_000)
    table = LogTable.create(spark, str(root), "tfile", time_zone="UTC")
    with pytest.raises(Exception):
        table.read().collect()
    rows = table.read(ignoreCorruptFiles="true").collect()
    expected = [v.decode("utf-8", errors="replace") for v in VALUES]
    assert sorted(r.value for r in rows) == sorted(expected)
    assert {(r.app_id, r.dt, r.hour) for r in rows} == {("application_1_0001", "2026-08-29", "10")}
    keyed = table.read(withKeys=True, ignoreCorruptFiles="true")
    assert keyed.columns[:2] == ["key", "value"]
    assert keyed.filter(F.col("app_id") == "other").count() == 0
