"""Unreadable files, zero-byte files and SQL over changing files. All logs are made up for the tests."""

import bz2
import gzip
import os

import pytest
import zstandard

from conftest import write_file
from logshelf import LogTable
from logshelf.sources import health, schema

LINE = '{"Event":"E"}\n'


def test_application_health(spark, tmp_path):
    root = str(tmp_path)
    frames = b"".join(zstandard.compress(LINE.encode() * 3) for _ in range(4))
    long = (LINE * 200_000).encode()
    for name, data in {"plain": LINE * 2 + " \n\n" + LINE[:-1], "empty": "", "copy._COPYING_": LINE, "two.gz": gzip.compress(LINE.encode()) * 2,
                       "two.bz2": bz2.compress(LINE.encode()) * 2, "many.zstd": frames, "long.gz": gzip.compress(long),
                       "cut.gz": gzip.compress(long)[:-2000], "cut.bz2": bz2.compress(long)[:-9], "cut.zstd": frames[:-3],
                       "framed.lz4": "x", "framed0.lz4": "", "junk": b"\xff\xfe\x00", "eventlog_v2_r/events_1_r": LINE,
                       "eventlog_v2_r/events_2_r.gz": b"no gzip", "eventlog_v2_r/appstatus_r": "x", "gone.inprogress": LINE}.items():
        write_file(root, name, data)
    found = {r["app_id"]: (r["unreadable_files"], r["records"]) for r in
             health.application_health(LogTable.create(spark, root, "json")).collect()}
    # Of two files that only differ in their codec, both belong to one application.
    assert found == {"plain": (0, 3), "empty": (0, 0), "copy._COPYING_": (0, 1), "two": (0, 4), "many": (0, 12), "long": (0, 200_000),
                     "cut": (3, None), "framed": (1, None), "framed0": (0, 0), "junk": (1, None), "r": (1, None)}
    with pytest.raises(Exception):
        LogTable.create(spark, root, "json").read(apps=["cut"]).count()
    assert LogTable.create(spark, root, "json").read(apps=["two", "plain"]).count() == 7


def test_zero_byte_files_are_files(spark, tmp_path):
    root = str(tmp_path)
    write_file(root, "a", "x\n")
    write_file(root, "b c/empty +.log", "")
    table = LogTable.create(spark, root, "text", time_zone="UTC", options={"wholetext": "true"})
    assert sorted((r["value"], r["app_id"]) for r in table.read().collect()) == [("", "b c"), ("x\n", "a")]
    assert [r["partition"].split("app_id=")[1] for r in table.partitions().collect()] == ["a", "b c"]
