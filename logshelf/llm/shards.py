"""Cuts a corpus into shards that all have the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.llm.scratch import Scratch

_RANGES_PER_PARTITION = 4


def _ranked(rows: DataFrame, group: list[str], order: list[str], place: Column, ranges: int) -> DataFrame:
    """Adds ``rank``, the 0-based place of each row in its group's order, and ``size``, the group's rows.

    ``place`` (0 up to 1, ascending in the order) deals a group out into ``ranges`` parts, so that no task sorts a
    whole group: a row's rank is its place within its part plus the counts of the parts before.
    """
    split = rows.withColumn("part", F.floor(place * ranges).cast("int"))
    counts = split.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group).orderBy("part")
    offsets = counts.select(
        *group, "part", (F.sum("n").over(before) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy(*group)).alias("size"))
    within = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order))
    numbered = split.withColumn("within", within)
    return numbered.join(offsets, [*group, "part"]).withColumn("rank", F.col("before") + F.col("within") - 1).drop(
        "part", "within", "before")


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 17) -> DataFrame:
    """Shard and slot of every document: columns id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The rows of each source are shuffled by a seeded hash of their id and spread evenly over the line from 0 to
    1 (fractional ranks). The line holds all sources in their proportions everywhere, so cutting the rows in its
    order into equal counts gives every shard the whole mixture. Shard counts differ by one at most.
    ``slot`` numbers a shard's rows from 0. ``size`` is the text's UTF-8 bytes plus 1.

    Null texts have no bytes; rows without a source are a source of their own; rows that repeat an id are
    placed one by one, the order of equal rows being of no effect.
    """
    spark = docs.sparkSession
    ranges = _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(docs[text_col], F.lit(""))
    key = F.xxhash64(F.lit(seed), docs[id_col].cast("string"))
    rows = docs.select(
        docs[id_col].alias("id"), F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")).alias("source"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        key.alias("key"))
    unit = F.shiftrightunsigned("key", 11) / F.lit(float(1 << 53))
    # Hashes are compared by their upper bits, which also deal them out, then whole.
    by_source = _ranked(rows.withColumnRenamed("size", "bytes").withColumn("unit", unit), ["source"],
                        ["unit", "key", "id", "bytes", "text_crc32"], F.col("unit"), ranges)
    # Each source starts at a place of its own, or all small sources would meet at the same few points.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / F.lit(float(1 << 53))
    line = Scratch(spark).save(by_source.select(
        "id", "source", "bytes", "text_crc32", "key", ((F.col("rank") + offset) / F.col("size")).alias("at"),
        F.lit(0).alias("all")), "mixture-line")
    placed = _ranked(line, ["all"], ["at", "source", "key", "id", "bytes", "text_crc32"], F.col("at"), ranges)
    exact = F.expr(f"(rank * {shards}) div size")
    first = F.expr(f"(shard * size + {shards - 1}) div {shards}")
    return placed.withColumn("shard", exact).select(
        F.col("id").alias(id_col), F.col("bytes").alias("size"), "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("rank") - first).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places the ``documents`` table in ``folder`` into 16 shards of equal row counts."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
