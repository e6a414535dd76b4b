"""Ranked lexical search: the best documents for each of a set of queries.

A document is a vector of term impacts, its score for a query the sum of those of the query's terms. Vectors are ordered by
length and searched in buckets, longest first, against the score that a query's k-th best document so far has:

1. By the Cauchy-Schwarz inequality no score in a bucket exceeds the query's length times that of the longest vector.
   Queries for which this is too little skip the bucket.
2. The largest value of each coordinate in the bucket bounds the scores further. With the scores of a query's strongest
   coordinates known, the bounds of the others tell which vectors may still get in.
3. Those are scored exactly, in integers.

The longest vectors of all are searched first, and the scores found there are known to every task that searches the rest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.llm import words as W
from logshelf.llm.scratch import Scratch

# Terms are runs of ASCII letters and digits and all of Unicode beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Queries that one pass over the documents answers; larger query sets take more passes.
BLOCK_QUERIES = 1000
_MATRIX_CELLS = 1 << 22
_FIRST_SHARE = 1 / 64
_STRONGEST = 8


def terms(text: str | None) -> Iterator[list[bytes]]:
    """Terms of a text in order, a part of a long text at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    return map(bytes.split, W.byte_pieces(data, b" "))


def _count_terms(numbers: dict[bytes, int]):
    """Per document: id, number of terms, and the numbers and counts of those that queries hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, which, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                n, found = 0, Counter()
                for part in terms(text):
                    n += len(part)
                    found.update(map(numbers.get, part))
                found.pop(None, None)
                sizes.append(n)
                which += found.keys()
                counts += found.values()
                ends.append(len(which))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(which, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])
    return run


def _impacts(weights: np.ndarray, documents: int, occurrences: int):
    """Vectors of term impacts with their lengths, from term counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, which, counts = (batch.column(i) for i in (1, 2, 3))
            ends = which.offsets.to_numpy() - which.offsets[0].as_py()
            tf = counts.flatten().to_numpy()
            sizes = 50 + 50 * n.to_numpy() * documents // occurrences
            rows = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            values = weights[which.flatten().to_numpy()] * (1_000_000_000 * tf // (1000 * tf + 20 * sizes[rows]))
            lengths = np.sqrt(np.bincount(rows, values.astype(float) ** 2, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), which, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)),
                 pa.array(lengths)], ["id", "terms", "impacts", "length"])
    return run


class Searcher:
    """The best documents for each query among vectors given longest first.

    ``least`` is the score that a query's documents need to be among its ``k`` best; it rises as documents are found.
    """

    def __init__(self, queries: list[np.ndarray], vocabulary: int, k: int, least: np.ndarray):
        self.queries = queries
        self.vocabulary = vocabulary
        self.k = k
        self.least = np.maximum(least, 1)
        self.best = np.zeros((len(queries), k), np.int64)
        self.lengths = np.sqrt([len(q) for q in queries])
        self.rows = max(64, _MATRIX_CELLS // max(vocabulary, 1))

    def search(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Query number, rows and scores of documents that may be among the query's best."""
        for start in range(0, batch.num_rows, self.rows):
            yield from self._search_bucket(batch.slice(start, self.rows), start)

    def _search_bucket(self, bucket: pa.RecordBatch, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        longest = bucket.column(3).to_numpy().max()
        alive = np.flatnonzero(self.lengths * longest * (1 + 1e-9) >= self.least)
        if not len(alive):
            return
        which = bucket.column(1)
        rows = np.repeat(np.arange(len(which)), np.diff(which.offsets.to_numpy()))
        matrix = np.zeros((self.vocabulary, len(which)), np.int64)
        matrix[which.flatten().to_numpy(), rows] = bucket.column(2).flatten().to_numpy()
        largest, order = matrix.max(axis=1), None
        for query in alive:
            own = self.queries[query]
            bounds = largest[own]
            if bounds.sum() < self.least[query]:
                continue
            strong = np.argsort(-bounds)
            own, bounds = own[strong], bounds[strong]
            scores = matrix[own[:_STRONGEST]].sum(axis=0)
            found = np.flatnonzero(scores + bounds[_STRONGEST:].sum() >= self.least[query])
            scores = scores[found] + matrix[np.ix_(own[_STRONGEST:], found)].sum(axis=0)
            good = scores >= self.least[query]
            found, scores = found[good], scores[good]
            if len(found) > self.k:
                if order is None:
                    order = pc.rank(bucket.column(0), "ascending", null_placement="at_start", tiebreaker="first").to_numpy()
                chosen = np.lexsort((order[found], -scores))[:self.k]
                found, scores = found[chosen], scores[chosen]
            if len(found):
                self.best[query] = np.sort(np.r_[self.best[query], scores])[-self.k:]
                self.least[query] = max(self.least[query], self.best[query][0])
                yield query, start + found, scores


def _search(queries: list[np.ndarray], vocabulary: int, k: int, least: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(queries, vocabulary, k, least)
        for batch in batches:
            for query, rows, scores in searcher.search(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), query, np.int32)),
                                                  batch.column(0).take(pa.array(rows)), pa.array(scores)],
                                                 ["query", "id", "score"])
    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _answer(texts: DataFrame, queries: list[set[bytes]], k: int, scratch: Scratch) -> DataFrame:
    """Columns query (its number), id, score and rank."""
    id_type = texts.schema["id"].dataType.simpleString()
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    counted = scratch.save(texts.mapInArrow(
        _count_terms(numbers), f"id {id_type}, n bigint, terms array<int>, counts array<bigint>"), "term-counts")
    documents, occurrences = counted.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(numbers), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    vectors = counted.filter(F.size("terms") > 0).mapInArrow(
        _impacts(weights, documents, occurrences), f"id {id_type}, terms array<int>, impacts array<bigint>, length double")
    # Equal lengths, as copies have, are parted by a hash of the id.
    by_length = [F.desc("length"), F.xxhash64("id")]
    vectors = scratch.save(vectors.filter("length > 0").repartitionByRange(*by_length).sortWithinPartitions(*by_length),
                           "impact-vectors")
    scratch.drop(counted)

    wanted = [np.array([numbers[t] for t in q], np.int64) for q in queries]
    cut = vectors.agg(F.percentile_approx("length", 1 - _FIRST_SHARE, 1000)).first()[0] or 0.0
    schema = f"query int, id {id_type}, score bigint"
    least = np.zeros(len(queries), np.int64)
    first = scratch.save(_top(vectors.filter(F.col("length") >= cut).mapInArrow(
        _search(wanted, len(numbers), k, least), schema), k), "search-first")
    for row in first.filter(F.col("rank") == k).collect():
        least[row["query"]] = row["score"]
    rest = vectors.filter(F.col("length") < cut).mapInArrow(_search(wanted, len(numbers), k, least), schema)
    answer = scratch.save(_top(first.drop("rank").union(rest), k), "search-answer")
    scratch.drop(first)
    scratch.drop(vectors)
    return answer


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query id, ``rank`` (from 1), id and ``score``.

    A term's weight falls with the number of documents that hold it. Its impact on a document rises with its count there
    and falls with the document's size. Each term of a query counts once. Of equal scores the smaller id comes
    first, a null id before all others. Null and empty texts, on either side, match nothing. Repeated documents or queries are
    answered one by one. If both id columns have one name, the queries' gets ``query_`` in front.

    Queries are a query set, read in blocks of ``BLOCK_QUERIES``, each answered before the next is read.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    name = query_col if query_col != id_col else f"query_{query_col}"
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    query_type = queries.schema[query_col].dataType.simpleString()
    answers, block = [], []

    def answer() -> None:
        ids = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(block)], f"query int, query_id {query_type}")
        found = _answer(texts, [t for _, t in block], k, scratch)
        answers.append(found.join(F.broadcast(ids), "query").select(
            F.col("query_id").alias(name), "rank", F.col("id").alias(id_col), "score"))
        block.clear()

    for row in queries.select(queries[query_col], queries[query_text_col]).toLocalIterator():
        wanted = {t for part in terms(row[1]) for t in part}
        if wanted:
            block.append((row[0], wanted))
        if len(block) == BLOCK_QUERIES:
            answer()
    if block:
        answer()
    if not answers:
        return spark.createDataFrame(
            [], f"`{name}` {query_type}, rank int, `{id_col}` {texts.schema['id'].dataType.simpleString()}, score bigint")
    return reduce(DataFrame.union, answers)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best rows of ``documents`` in ``folder`` for each item of its ``benchmark`` table."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
