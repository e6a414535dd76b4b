"""Search for benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity, so the search measures
containment: the share of the item's word shingles that the document holds. Items are grouped by size. An
item is represented by its least shingle hashes (a bottom-k MinHash sketch), as many as the items
of its size may miss, plus one: a document that holds enough of the item holds at least one of them.
So the search misses nothing, and the exact check only sees documents that share a sketch value.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm import words as W
from logshelf.llm.scratch import Scratch

# Word characters are ASCII letters and digits and all of Unicode beyond ASCII.
_TO_SPACE = bytes(0x20 if b < 128 and not chr(b).isalnum() else b for b in range(256))
#: Benchmark characters that one pass over the documents searches for; larger benchmarks take more passes.
BLOCK_CHARS = 16_000_000


def _shingle_set(text: str, length: int) -> set[bytes]:
    return set(W.shingles(text.lower().encode("utf-8", "surrogatepass").translate(_TO_SPACE).split(), length))


def _shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """Distinct hashes of the shingles of a text, ascending."""
    hashed = W.word_hashes(text.lower() if text else None, _TO_SPACE)
    if not len(hashed):
        return hashed
    starts = np.arange(max(1, len(hashed) - length + 1))
    return np.unique(W.SpanHasher(hashed).spans(starts, np.minimum(starts + length, len(hashed))))


class ItemIndex:
    """Sketches of a block of benchmark items, by size class."""

    def __init__(self, items: list[tuple[object, str]], shingle_words: int, containment: float):
        self.length = shingle_words
        self.share = Fraction(str(containment))
        self.items = [(item, _shingle_set(text, shingle_words)) for item, text in items]
        classes: dict[int, list[tuple[np.ndarray, int]]] = {}
        for at, (_, text) in enumerate(items):
            hashed = _shingle_hashes(text, shingle_words)
            if len(hashed):
                sketch = hashed[:len(hashed) - ceil(len(hashed) * self.share) + 1]
                classes.setdefault(len(hashed).bit_length(), []).append((sketch, at))
        self.classes = []
        for sketches in classes.values():
            values = np.concatenate([s for s, _ in sketches])
            owners = np.repeat([at for _, at in sketches], [len(s) for s, _ in sketches])
            order = np.argsort(values, kind="stable")
            self.classes.append((values[order], owners[order]))

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """Items of which the text holds at least the wanted share of shingles, with that share."""
        hashed = _shingle_hashes(text, self.length)
        candidates: set[int] = set()
        for values, owners in self.classes:
            # Sketches hold least values, so only the document's hashes up to the class's largest can match.
            low = hashed[:np.searchsorted(hashed, values[-1], "right")]
            left, right = np.searchsorted(values, low, "left"), np.searchsorted(values, low, "right")
            for i in np.flatnonzero(right > left):
                candidates.update(owners[left[i]:right[i]].tolist())
        if not candidates:
            return []
        held, found = _shingle_set(text, self.length), []
        for at in sorted(candidates):
            item, wanted = self.items[at]
            common = len(wanted & held)
            if common >= self.share * len(wanted):
                found.append((item, common / len(wanted)))
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                         containment: float = 0.8) -> DataFrame:
    """Every document that holds a benchmark item: columns id, item id and ``containment``.

    Words are compared in lower case and without punctuation. A text of fewer words than a shingle is one
    shingle, so a very short item is found only in documents that consist of it. Null and empty texts,
    on either side, match nothing. Repeated documents or items each give a row.

    The benchmark is a query set: it is read in blocks of about ``BLOCK_CHARS`` characters (or one item). Each block is
    searched for in one pass over the documents, without a shuffle, and its matches are written before the next is read.
    If both id columns have one name, the items' gets ``item_`` in front.
    """
    scratch = Scratch(docs.sparkSession)
    item_name = item_col if item_col != id_col else f"item_{item_col}"
    item_type = benchmark.schema[item_col].dataType
    out_schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, `{item_name}` {item_type.simpleString()}, "
                  "containment double")
    texts = docs.select(docs[id_col], docs[text_col])
    found, block, size = [], [], 0

    def search() -> None:
        index = ItemIndex(block, shingle_words, containment)
        found.append(scratch.save(texts.mapInArrow(_search(index, id_col, item_name, item_type), out_schema), "benchmark-matches"))

    for item, text in benchmark.select(benchmark[item_col], benchmark[item_text_col]).toLocalIterator():
        if text:
            block.append((item, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            search()
            block, size = [], 0
    if block:
        search()
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], out_schema)


def _search(index: ItemIndex, id_name: str, item_name: str, item_type):
    from pyspark.sql.pandas.types import to_arrow_type

    arrow_type = to_arrow_type(item_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *match) for row, text in enumerate(batch.column(1).to_pylist())
                     for match in index.search(text)]
            rows, item, share = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(item, arrow_type),
                 pa.array(share, pa.float64())], [id_name, item_name, "containment"])
    return run


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``documents`` in ``folder`` that hold items of its ``benchmark`` table."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item (see ``find_benchmark_items``)."""
    found = find_benchmark_items(docs, benchmark, id_col, text_col, shingle_words=shingle_words,
                                 containment=containment)
    gone = found.select(F.col(id_col).alias("gone_id")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]), "left_anti")
