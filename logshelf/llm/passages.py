"""Removal of word passages that an earlier document already holds.

Every run of ``window`` words is an edge of a De Bruijn graph over the corpus; edges that occur
more than once are repeated text. A graph of single edges would be as large as the corpus times the
window, so edges are handled as paths from the start: consecutive windows that share their minimizer
(the short word run in them with the least hash) form one path, named by that minimizer. Equal windows have equal
minimizers, so they always lie on paths of the same name.

1. One row per path is sent to its name's partition; names that occur once are unique text and end there.
2. Paths that hold the same words are compacted into one: a join with its first source coordinate settles all
   windows of the other copies at once.
3. Only where different paths share a name, at the ends of copied passages, is one copy of each opened into single
   windows, which are joined with their own first coordinates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm import words as W
from logshelf.llm.keys import row_key
from logshelf.llm.scratch import Scratch

_MINIMIZER_WORDS = 6
_CHUNK = 1 << 15
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_WINDOW_ROWS = 1 << 16
# Texts that a task works on at once; Spark hands over thousands.
_TEXTS_AT_ONCE = 256


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few texts, so that a task's memory doesn't grow with what is made of them."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(start, _TEXTS_AT_ONCE)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value (by its upper 48 bits, leftmost of equals) in every run of ``width`` values."""
    packed = (values >> np.uint64(16) << np.uint64(16)) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done * 2 <= width:
        packed = np.minimum(packed[:-done], packed[done:])
        done *= 2
    if done < width:
        packed = np.minimum(packed[:done - width], packed[width - done:])
    return (packed & np.uint64(0xFFFF)).astype(np.int64)


def paths(word_hashes: np.ndarray, window: int, minimizer_words: int) -> tuple[np.ndarray, ...]:
    """Paths of one text: name, content hash, first and last window start.

    The content hash covers all words of the path's windows and the minimizer's place among them.
    """
    n = len(word_hashes) - window + 1
    if n <= 0:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty
    hasher = W.SpanHasher(word_hashes)
    at = np.arange(len(word_hashes) - minimizer_words + 1)
    runs = hasher.spans(at, at + minimizer_words)
    width = window - minimizer_words + 1
    least = np.concatenate([i + _sliding_argmin(runs[i:i + _CHUNK + width - 1], width) for i in range(0, n, _CHUNK)])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], n] - 1
    place = (least[first] - first).astype(np.uint64)
    content = W.mix(W.SpanHasher(word_hashes, 1).spans(first, last + window) + place)
    return runs[least[first]], content, first, last


def _key_arrays(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    """The id and copy columns repeated for the given row numbers."""
    return [batch.column(i).take(pa.array(rows)) for i in (0, 1)]


def _path_rows(window: int, minimizer_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = [paths(W.word_hashes(t.as_py()), window, minimizer_words) for t in batch.column(2)]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            name, content, first, last = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [*_key_arrays(batch, rows), pa.array(name.view(np.int64)), pa.array(content.view(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array((last - first).astype(np.int32))],
                ["id", "copy", "name", "content", "start", "more"])
    return run


def _window_rows(window: int):
    """Single windows of the listed paths: two independent hashes and the start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            spans = batch.column(3).to_pylist()
            for row, text in enumerate(batch.column(2).to_pylist()):
                if not spans[row]:
                    continue
                hashed = W.word_hashes(text)
                hashers = W.SpanHasher(hashed), W.SpanHasher(hashed, 1)
                starts = np.concatenate([np.arange(s["start"], s["start"] + s["more"] + 1) for s in spans[row]])
                for i in range(0, len(starts), _WINDOW_ROWS):
                    part = starts[i:i + _WINDOW_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [*_key_arrays(batch, np.full(len(part), row)),
                         *(pa.array(h.spans(part, part + window).view(np.int64)) for h in hashers),
                         pa.array(part.astype(np.int32))], ["id", "copy", "name", "content", "start"])
    return run


def cut_passages(text: str | None, spans: list[dict] | None, window: int) -> tuple[str | None, int, int]:
    """The text without the words that the windows of ``spans`` cover, its word count and how many went.

    Each removed word takes the white space after it along; a text that loses nothing stays as it is.
    """
    n = len(W.split_words(text))
    if not spans:
        return text, n, 0
    edge = np.zeros(n + 1, np.int64)
    for s in spans:
        edge[s["start"]] += 1
        edge[s["start"] + s["more"] + window] -= 1
    covered = np.cumsum(edge[:n]) > 0
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    change = np.flatnonzero(np.diff(np.r_[True, covered, True]))
    kept = [text[:starts[0]]] + [text[starts[a]:starts[b]] for a, b in zip(change[::2], change[1::2])]
    return "".join(kept), n, int(covered.sum())


def _later(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose coordinate isn't the first one of their key."""
    return rows.join(firsts, keys).filter(~F.struct("id", "copy", "start").eqNullSafe(F.col("first")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 20) -> DataFrame:
    """``docs`` plus ``kept`` (the remaining text), ``n_words`` and ``n_removed``.

    A word is removed if it lies in a run of ``window`` words that also starts earlier: in a document with a
    smaller id, or further to the front of the same one. Runs are judged on the input texts. Null texts
    stay null and have no words; texts shorter than the window lose nothing. A null id sorts before all
    others. Rows with equal id and text count as one document, so they aren't copies of each other; with
    equal id and other text, the one with the smaller text hash is the earlier.
    """
    scratch = Scratch(docs.sparkSession)
    key = row_key(docs, id_col, text_col)
    texts = docs.select(key.alias("_key"), docs[text_col].alias("_text")).select("_key.*", F.col("_text").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    id_schema = f"id {id_type}, copy bigint"
    path_schema = f"{id_schema}, name bigint, content bigint, start int, more int"
    found = texts.mapInArrow(_path_rows(window, min(_MINIMIZER_WORDS, window)), path_schema)
    # Lists of names are written before they are joined: Spark splits a join on a frequent name, but not below an aggregate.
    repeated = scratch.save(found.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name"), "repeated-names")
    shared = scratch.save(found.join(repeated, "name"), "shared-paths")

    # Of paths with equal words all but the first are copies as a whole.
    firsts = scratch.save(shared.groupBy("name", "content").agg(
        F.min(F.struct("id", "copy", "start")).alias("first"), F.min("more").alias("more")), "distinct-paths")
    straight = _later(shared, firsts.drop("more"), ["name", "content"]).select("id", "copy", "start", "more")
    branching = scratch.save(firsts.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name"), "branching-names")
    opened = firsts.join(branching, "name").select("first.*", "more").groupBy("id", "copy").agg(
        F.collect_list(F.struct("start", "more")).alias("spans"))
    windows = scratch.save(
        _with_spans(texts, opened).select("id", "copy", "text", "spans").mapInArrow(
            _window_rows(window), f"{id_schema}, name bigint, content bigint, start int"), "windows")
    first = windows.groupBy("name", "content").agg(F.min(F.struct("id", "copy", "start")).alias("first"),
                                                   F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    single = _later(windows, first, ["name", "content"]).select("id", "copy", "start", F.lit(0).alias("more"))
    spans = scratch.save(straight.union(single).groupBy("id", "copy").agg(
        F.collect_list(F.struct("start", "more")).alias("spans")), "repeated-spans")
    for table in (repeated, shared, firsts, branching, windows):
        scratch.drop(table)

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for part in _parts(pa.RecordBatch.from_arrays(list(b), ["text", "spans"]) for b in batches):
            rows = [cut_passages(t, s, window) for t, s in zip(*(c.to_pylist() for c in part.columns))]
            kept, n, removed = zip(*rows)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n, pa.int64()),
                                              pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])

    result = F.arrow_udf(cut, "kept string, n_words bigint, n_removed bigint")
    joined = _with_spans(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"))
                         .select("row", "key.id", "key.copy"), spans)
    done = joined.select("row", result(F.col(f"row.`{text_col}`"), "spans").alias("cut"))
    own = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("kept", "n_words", "n_removed")]
    return done.select(*own, "cut.*")


def _with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows with the spans of their document, null where there are none."""
    spans = spans.select(F.col("id").alias("of_id"), F.col("copy").alias("of_copy"), "spans")
    return rows.join(spans, rows["id"].eqNullSafe(spans["of_id"]) & (rows["copy"] == spans["of_copy"]), "left").drop(
        "of_id", "of_copy")


def kept_words(kept: Column) -> Column:
    """Words of a text joined by single spaces; null gives an empty text."""
    return F.coalesce(F.trim(F.regexp_replace(kept, r"[\x20\x09-\x0D]+", " ")), F.lit(""))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each row of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words(F.col("kept")), 256).alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                           length_col: str = "n_chars", window: int = 20) -> DataFrame:
    """``docs`` without repeated passages; documents that consist of nothing else are left out.

    ``length_col``, if there is one, is set to the new length of shortened texts.
    """
    cut = remove_repeated_passages(docs, id_col, text_col, window).filter("n_removed = 0 or n_removed < n_words")
    shortened = F.col("n_removed") > 0
    new = {text_col: F.col("kept")}
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        new[length_col] = F.when(shortened, F.char_length("kept").cast(kind)).otherwise(F.col(f"`{length_col}`"))
    return cut.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
