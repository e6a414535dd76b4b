"""Removal of lines that an earlier document already holds.

The lines seen so far are kept as an index of sorted runs. Documents come in batches of ascending ids: the line hashes of
a batch are anti-joined with every run, and what is new becomes a run of its own. Runs lie in levels. A level that is full
is merged into one run of the next, so their number grows with the logarithm of the number of batches. All runs
are bucketed by hash, so an anti-join moves only the new batch, never the index.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm.keys import row_key
from logshelf.llm.scratch import Scratch, new_path

_SPACES = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SAMPLE_IDS = 10_000


class LineRuns:
    """Index of line hashes with the first document that holds each: levels of sorted runs without common hashes."""

    def __init__(self, spark: SparkSession, runs_per_level: int = 3):
        self.spark = spark
        self.runs_per_level = runs_per_level
        self.levels: list[list[str]] = []
        self._paths: dict[str, str] = {}

    def _write(self, rows: DataFrame, level: int) -> None:
        name, path = f"line_run_{uuid.uuid4().hex}", new_path(self.spark, "line-run")
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.repartition(buckets, "hash").write.bucketBy(buckets, "hash").sortBy("hash").format("parquet")
         .option("path", path).saveAsTable(name))
        self._paths[name] = path
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _remove_run(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE {name}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _union(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.union, [self.spark.table(n) for n in names])

    def add(self, firsts: DataFrame) -> None:
        """Add the hashes that no run holds yet. ``firsts`` has distinct values of ``hash``, and ``first``, the document."""
        for name in [n for level in self.levels for n in level]:
            firsts = firsts.join(self.spark.table(name).select("hash"), "hash", "left_anti")
        self._write(firsts, 0)
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._write(self._union(full), level + 1)
            for name in full:
                self._remove_run(name)
            level += 1

    def table(self) -> DataFrame:
        """All hashes with their first documents."""
        return self._union([n for level in self.levels for n in level])

    def remove(self) -> None:
        """Remove all runs."""
        for name in list(self._paths):
            self._remove_run(name)
        self.levels = []


def line_key(line: Column) -> Column:
    """What lines are compared by: white space at both ends stripped, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(_SPACES)), _UPPER, _LOWER)


def _batch_ends(ids: DataFrame, batches: int) -> list:
    """Ids that part the rows into about equal batches, from a sample spread by hash. They affect speed only."""
    sample = ids.filter("id is not null").distinct().orderBy(F.xxhash64("id")).limit(_SAMPLE_IDS).orderBy("id").collect()
    return sorted({sample[len(sample) * i // batches]["id"] for i in range(1, batches)}) if sample else []


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                        batches: int = 4) -> DataFrame:
    """``docs`` plus ``kept`` (the remaining text), ``n_lines`` (before) and ``n_dropped``.

    Of lines with equal keys (see ``line_key``) of at least ``min_chars`` characters, those of the smallest id stay, all of
    them, and those of other documents go. Lines are parted by line feeds. Null and empty texts are one empty line, and
    a text that loses nothing stays as it is. Rows that share an id count as one document. Rows without an id
    are left whole, and others aren't compared with them.
    """
    spark = docs.sparkSession
    scratch, runs = Scratch(spark), LineRuns(spark)
    key = row_key(docs, id_col, text_col)
    texts = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"))
    own_lines = F.split(F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")), "\n")
    found = texts.filter("key.id is not null").select("key.*", F.posexplode(own_lines).alias("at", "line")).select(
        "id", "copy", "at", line_key(F.col("line")).alias("line")).filter(F.char_length("line") >= min_chars)
    # Half of a SHA-256 tells any two lines apart.
    lines = scratch.save(found.select("id", "copy", "at", F.unhex(F.left(F.sha2("line", 256), F.lit(32))).alias("hash")),
                         "line-hashes")
    ends = _batch_ends(lines.select("id"), batches)
    for after, end in zip([None, *ends], [*ends, None]):
        batch = lines
        if after is not None:
            batch = batch.filter(F.col("id") > F.lit(after))
        if end is not None:
            batch = batch.filter(F.col("id") <= F.lit(end))
        runs.add(batch.groupBy("hash").agg(F.min("id").alias("first")))
    # Joined by hash and document, a line that very many documents hold is spread over all tasks. Both this list and
    # that of repeated lines grow with the corpus, so neither is broadcast.
    firsts = runs.table().select("hash", F.col("first").alias("id")).hint("merge")
    gone = scratch.save(lines.join(firsts, ["hash", "id"], "left_anti").groupBy(F.struct("id", "copy").alias("of")).agg(
        F.collect_set("at").alias("gone")), "repeated-lines")
    runs.remove()
    scratch.drop(lines)
    joined = texts.join(gone.hint("merge"), texts["key"] == gone["of"], "left").select("row", "gone", own_lines.alias("lines"))
    size = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), size - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col(f"row.`{text_col}`")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("kept", "n_lines", "n_dropped")]
    return joined.select(*own, kept.alias("kept"), size.cast("bigint").alias("n_lines"),
                         F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what is left of each row of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
