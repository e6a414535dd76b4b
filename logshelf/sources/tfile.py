"""Hadoop TFile (YARN aggregated log) files as a log table.

A TFile is a BCFile container: a 16-byte magic, compressed data blocks, meta blocks,
a meta index, then an 8-byte meta-index offset, a 4-byte version and the magic again.
The meta block ``data:BCFile.index`` names the codec and lists every data block's
offset, compressed size and raw size. A data block is a run of entries; an entry is a
key (length, bytes) and a value written as one or more chunks (a negative length marks
a chunk that more chunks follow).

Files are read with Spark's ``binaryFile`` source and decoded by a vectorised pandas
UDF on the executors, one file per row; ``explode`` then gives one row per entry. A
filter on ``_metadata``-derived columns above the ``explode`` still prunes files.
"""

from __future__ import annotations

import struct
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Ship this module's code with its pandas functions, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BCFile magic bytes, at both ends of every TFile.
BCFILE_MAGIC = bytes([0xD1, 0x11, 0xD3, 0x68, 0x91, 0xB5, 0xD7, 0xB6,
                      0x39, 0xDF, 0x41, 0x40, 0x92, 0xBA, 0xE1, 0x50])
DATA_INDEX_NAME = "data:BCFile.index"
SUPPORTED_CODECS = ("none", "gz")


class TFileError(ValueError):
    """The bytes are not a readable TFile."""


class _Reader:
    def __init__(self, buf: bytes, pos: int = 0):
        self.buf = buf
        self.pos = pos

    def byte(self) -> int:
        if self.pos >= len(self.buf):
            raise TFileError("unexpected end of data")
        b = self.buf[self.pos]
        self.pos += 1
        return b - 256 if b > 127 else b

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.buf):
            raise TFileError("unexpected end of data")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def unsigned(self, n: int) -> int:
        return int.from_bytes(self.take(n), "big", signed=False)

    def signed(self, n: int) -> int:
        return int.from_bytes(self.take(n), "big", signed=True)

    def vlong(self) -> int:
        """TFile's variable-length integer (not Hadoop's WritableUtils encoding)."""
        first = self.byte()
        if first >= -32:
            return first
        group = (first + 128) // 8
        if 7 <= group <= 11:
            return ((first + 52) << 8) | self.unsigned(1)
        if 3 <= group <= 6:
            return ((first + 88) << 16) | self.unsigned(2)
        if 1 <= group <= 2:
            return ((first + 112) << 24) | self.unsigned(3)
        length = first + 129
        if 4 <= length <= 8:
            return self.signed(length)
        raise TFileError("corrupted variable-length integer")

    def string(self) -> str | None:
        n = self.vlong()
        if n < 0:
            return None
        return self.take(n).decode("utf-8")

    def region(self) -> tuple[int, int, int]:
        return self.vlong(), self.vlong(), self.vlong()


def _decompress(codec: str, data: bytes) -> bytes:
    if codec == "none":
        return data
    if codec == "gz":
        return zlib.decompress(data)
    raise TFileError(f"unsupported TFile codec: {codec}")


def decode_entries(data: bytes) -> list[tuple[bytes, bytes]]:
    """All (key, value) entries of a TFile, in file order."""
    if len(data) < 44 or data[:16] != BCFILE_MAGIC or data[-16:] != BCFILE_MAGIC:
        raise TFileError("not a TFile: magic bytes missing")
    (meta_offset,) = struct.unpack(">q", data[-28:-20])
    if not 16 <= meta_offset < len(data) - 28:
        raise TFileError("meta index offset out of range")
    meta = _Reader(data, meta_offset)
    entries = {}
    for _ in range(meta.vlong()):
        name, codec, region = meta.string(), meta.string(), meta.region()
        entries[name] = (codec, region)
    if DATA_INDEX_NAME not in entries:
        raise TFileError("no data index")
    codec, (off, csize, _) = entries[DATA_INDEX_NAME]
    index = _Reader(_decompress(codec, data[off:off + csize]))
    data_codec = index.string()
    blocks = [index.region() for _ in range(index.vlong())]
    out: list[tuple[bytes, bytes]] = []
    for off, csize, _ in blocks:
        if off < 16 or off + csize > len(data):
            raise TFileError("data block out of range")
        block = _Reader(_decompress(data_codec, data[off:off + csize]))
        while block.pos < len(block.buf):
            key = block.take(block.vlong())
            chunks = []
            while True:
                n = block.vlong()
                if n < 0:
                    chunks.append(block.take(-n))
                    continue
                chunks.append(block.take(n))
                break
            out.append((key, b"".join(chunks)))
    return out


def decode_values(data: bytes) -> list[str]:
    """Entry values as UTF-8 text (invalid sequences become U+FFFD); keys are dropped."""
    return [v.decode("utf-8", errors="replace") for _, v in decode_entries(data)]


def _decoder(skip_corrupt: bool):
    def decode(contents: pd.Series) -> pd.Series:
        out = []
        for data in contents:
            if data is None:
                out.append(None)
                continue
            try:
                out.append(decode_values(bytes(data)))
            except (TFileError, zlib.error, UnicodeDecodeError, struct.error):
                if not skip_corrupt:
                    raise
                out.append(None)
        return pd.Series(out)
    return F.pandas_udf(decode, ArrayType(StringType()))


def _entries_decoder(skip_corrupt: bool):
    def decode(contents: pd.Series) -> pd.Series:
        out = []
        for data in contents:
            try:
                pairs = decode_entries(bytes(data)) if data is not None else None
                out.append(None if pairs is None else [
                    {"key": k.decode("utf-8", errors="replace"), "value": v.decode("utf-8", errors="replace")}
                    for k, v in pairs])
            except (TFileError, zlib.error, struct.error):
                if not skip_corrupt:
                    raise
                out.append(None)
        return pd.Series(out)
    return F.pandas_udf(decode, "array<struct<key:string,value:string>>")


def read_tfile_frame(spark: SparkSession, load_paths, options: dict, with_keys: bool = False) -> DataFrame:
    """Rows of ``value`` (and ``key`` when asked) per TFile entry, with file metadata columns."""
    skip = str(options.get("ignorecorruptfiles", "false")).lower() == "true"
    io = {k: v for k, v in options.items()
          if k in ("ignorecorruptfiles", "ignoremissingfiles", "pathglobfilter", "modifiedbefore", "modifiedafter")}
    files = spark.read.format("binaryFile").options(**io).option("recursiveFileLookup", "true").load(load_paths)
    md = files.metadataColumn("_metadata")
    meta = [md.file_path.alias("_file_path"), md.file_modification_time.alias("_mtime"),
            md.file_size.alias("_size"), md.file_block_start.alias("_block_start"),
            md.file_block_length.alias("_block_length")]
    if with_keys:
        rows = files.select(F.explode(_entries_decoder(skip)(F.col("content"))).alias("_e"), *meta)
        return rows.select(F.col("_e.key").alias("key"), F.col("_e.value").alias("value"),
                           "_file_path", "_mtime", "_size", "_block_start", "_block_length")
    return files.select(F.explode(_decoder(skip)(F.col("content"))).alias("value"), *meta)
