"""Near-duplicate documents by SimHash fingerprints, matched with multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm import words as W
from logshelf.llm.components import connected_components
from logshelf.llm.scratch import Scratch

BITS = 64
_HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 values.

    A-Z are lower-cased first; a text without words has fingerprint 0.
    """
    words = W.split_words(text)
    words = b" ".join(words).lower().split()
    counts, total = np.zeros(BITS, np.int64), 0
    for start in range(0, max(len(words) - shingle_words + 1, min(len(words), 1)), _CHUNK):
        values = W.hashes(W.shingles(words[start:start + _CHUNK + shingle_words - 1], shingle_words), _HASH_SEED)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
        total += len(values)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""
    def batch(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(batch, "bigint")(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(positions: range, radius: int) -> list[int]:
    """Every way to flip up to ``radius`` of the given bits, as masks."""
    return [sum(1 << p for p in chosen) for r in range(radius + 1) for chosen in combinations(positions, r)]


def _segments(distance: int, count: int) -> list[tuple[int, int, list[int]]]:
    """Number, bit mask and flips of each segment.

    If two fingerprints differ in at most ``distance`` bits, then one of the first
    ``distance % count + 1`` segments differs in at most ``distance // count`` bits, or one of the others
    in fewer than that. So only these small balls are searched.
    """
    edges = [BITS * i // count for i in range(count + 1)]
    found = []
    for i in range(count):
        positions = range(edges[i], edges[i + 1])
        radius = distance // count - (i > distance % count)
        found.append((i, sum(1 << p for p in positions), _flips(positions, radius) if radius >= 0 else []))
    return found


def fingerprint_links(prints: DataFrame, distance: int, scratch: Scratch, segments: int = 2,
                      bucket_rows: int = 256) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct values in column ``fp``. Each is stored in one table per segment under its
    segment's value and looked up under all values in a small Hamming ball; matches are kept if
    their complete distance is within bounds. Of two values one flip set apart only one looks up the other.

    A bucket of more than ``bucket_rows`` fingerprints, as a large family of near copies makes, isn't paired
    off. All fingerprints that meet in such buckets are linked through common neighbours instead (see
    ``_neighbour_links``), which joins the same ones and makes a fixed number of rows for each.
    """
    parts = _segments(distance, segments)
    fp = F.col("fp")
    table = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), fp.bitwiseAND(F.lit(_signed(mask))).alias("value"))
        for i, mask, _ in parts])).alias("at")).select("fp", "at.*")
    flips = F.array(*[F.struct(F.lit(i).alias("segment"), F.lit(_signed(mask)).alias("mask"),
                               F.lit(_signed(flip)).alias("flip"), F.lit(_signed(flip & -flip)).alias("low"))
                      for i, mask, balls in parts for flip in balls])
    probes = (prints.select("fp", F.explode(flips).alias("p"))
              .filter(fp.bitwiseAND(F.col("p.low")) == 0)
              .select("fp", "p.segment", "p.flip",
                      fp.bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.mask")).alias("value")))
    sizes = table.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("size"))
    hits = scratch.save(probes.join(sizes, ["segment", "value"]).filter("flip <> 0 or size > 1"), "hits")

    other = table.withColumnRenamed("fp", "other")
    pairs = (hits.filter(F.col("size") <= bucket_rows).join(other, ["segment", "value"])
             .filter((F.col("flip") != 0) | (fp < F.col("other")))
             .filter(F.bit_count(fp.bitwiseXOR(F.col("other"))) <= distance)
             .select(fp.alias("a"), F.col("other").alias("b")))
    crowded = hits.filter(F.col("size") > bucket_rows)
    members = crowded.select("segment", "value").distinct().join(table, ["segment", "value"]).select("fp")
    return pairs.union(_neighbour_links(crowded.select("fp").union(members).distinct(), distance))


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """The same links through common neighbours, without pairs.

    Two values at most ``distance`` bits apart have a value between them, at most half the distance (rounded
    down) from one and half (rounded up) from the other. All that share such a neighbour are linked to
    the least of its near ones, which is never further than ``distance`` away.
    """
    near, far = distance // 2, distance - distance // 2
    flips = F.array(*[F.struct(F.lit(_signed(m)).alias("flip"), F.lit(m.bit_count() <= near).alias("near"))
                      for m in _flips(range(BITS), far)])
    around = prints.select("fp", F.explode(flips).alias("f")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("f.flip")).alias("between"), "f.near")
    centres = around.groupBy("between").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("centre"),
                                            F.count(F.lit(1)).alias("n")).filter("n > 1")
    return around.join(centres, "between").filter("fp <> centre").select(
        F.col("fp").alias("a"), F.col("centre").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document: columns id, ``fingerprint`` (hex) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id reachable through links. Equal fingerprints are one node of the graph, so copies are never
    paired. Null and empty texts have fingerprint 0 and are linked like any other; repeated rows each
    get a row; a null id is never the smallest, and a group of null ids alone has a null ``component_id``.
    """
    scratch = Scratch(docs.sparkSession)
    marked = scratch.save(docs.select(docs[id_col].alias("id"), fingerprints(docs[text_col], shingle_words).alias("fp")),
                          "fingerprints")
    classes = scratch.save(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "classes")
    roots = connected_components(fingerprint_links(classes.select("fp"), distance, scratch), scratch)
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(first, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         distance: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of every group of near duplicates.

    Rows without an id are kept, as nothing tells them apart; rows that share an id stay or go together.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    gone = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone_id")).distinct()
    return docs.join(gone, docs[id_col] == gone["gone_id"], "left_anti")
