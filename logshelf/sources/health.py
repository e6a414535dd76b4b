"""Which log files can be read in full, found without failing on those that can't."""

from __future__ import annotations

import bz2
import codecs
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logshelf.functions import paths as P
from logshelf.sources import wholefile
from logshelf.sources.table import LogTable

# Ship this module's code with its functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECE_BYTES = 1 << 20


def _decompressor(name: str):
    if name.endswith(".gz"):
        return zlib.decompressobj(31)
    if name.endswith(".bz2"):
        return bz2.BZ2Decompressor()
    import zstandard  # needed for such files alone

    return zstandard.ZstdDecompressor().decompressobj()


def _pieces(name: str, content: memoryview) -> Iterator[bytes]:
    """The file's text in pieces, decompressed as its suffix says; raises an error where that is impossible."""
    if name.endswith((".lz4", ".snappy", ".lzf")):
        raise ValueError("framed by Spark")
    if not name.endswith((".gz", ".bz2", ".zstd")):
        yield from (bytes(content[i:i + _PIECE_BYTES]) for i in range(0, len(content), _PIECE_BYTES))
        return
    while len(content):  # such files may hold several streams
        stream, at = _decompressor(name), 0
        while not stream.eof:
            if at >= len(content):
                raise EOFError("the compressed stream ends early")
            yield stream.decompress(content[at:at + _PIECE_BYTES])
            at += _PIECE_BYTES
        content = content[min(at, len(content)) - len(stream.unused_data):]


def count_records(name: str, content: memoryview) -> int | None:
    """Non-blank lines of a log file; None if it can't be read to its end or isn't text."""
    decoder, found, rest = codecs.getincrementaldecoder("utf-8")(), 0, ""
    try:
        for piece in _pieces(name, content):
            *lines, rest = (rest + decoder.decode(piece)).split("\n")
            found += sum(not line.isspace() and line != "" for line in lines)
        rest += decoder.decode(b"", final=True)
    except Exception:  # each library has errors of its own for damaged data
        return None
    return found + (rest != "" and not rest.isspace())


def file_health(table: LogTable) -> DataFrame:
    """Every kept file of a log table: ``app_id``, ``rel_path`` and ``records``, null for files that can't be read in full.

    Each file is tried on its own on the executors, so a damaged one ends no job. Compressed content is held once (at most 2 GB)
    and decompressed in pieces.
    """
    def batch(names: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array([count_records(n, memoryview(c.as_buffer())) for n, c in zip(names.to_pylist(), contents)], pa.int64())

    spark = table.spark
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table.root)
    path = files.metadataColumn("_metadata").file_path
    files = files.select(P.relative_path(path, table.root).alias("rel_path"), "content").filter(P.is_kept(F.col("rel_path")))
    tried = files.select("rel_path", F.arrow_udf(batch, "bigint")("rel_path", "content").alias("records"))
    copies = wholefile.read_copying_files(spark, table._copying_statuses())
    lines = F.filter(wholefile.content_lines(F.col("content")), lambda line: ~line.rlike(r"^\s*$"))
    copies = copies.select(P.relative_path(F.col("file_path"), table.root).alias("rel_path"), F.size(lines).cast("bigint").alias("records"))
    empty = table.files().filter("size = 0").select("rel_path", F.lit(0).cast("bigint").alias("records"))
    found = tried.union(copies.filter(P.is_kept(F.col("rel_path")))).union(empty.join(copies, "rel_path", "left_anti"))
    return found.select(P.app_id(F.col("rel_path")).alias("app_id"), "rel_path", "records")


def application_health(table: LogTable) -> DataFrame:
    """Applications with the number of their unreadable files, and of their records if there are none."""
    files = file_health(table).groupBy("app_id").agg(
        F.count(F.when(F.col("records").isNull(), 1)).alias("unreadable_files"), F.sum("records").alias("records"))
    return files.withColumn("records", F.when(F.col("unreadable_files") == 0, F.col("records")))
