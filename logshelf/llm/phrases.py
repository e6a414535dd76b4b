"""Phrases whose words occur together far more often than apart, per language.

The counts of all phrases come from suffix trees cut off at the longest phrase, and no tree has to hold the whole corpus:

1. Word counts tell which suffixes matter: those that begin with two frequent words.
2. Suffixes are dealt into groups by their first words. A prefix with more suffixes than a group may hold is
   extended by one more word, as often as needed, so that any group fits in memory.
3. Each group builds its subtree on its own: sorted suffixes, whose equal neighbours are leaves. A phrase's count is the
   total of the leaves below it.

Words are 64-bit hashes until the best phrases are known.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logshelf.llm import words as W
from logshelf.llm.scratch import Scratch

UNKNOWN = "und"
_SEED = 42  # that of Spark's xxhash64
# A-Z in lower case; tab as space; . , ; : ! ? and line breaks as the byte FF, which no text holds.
_BREAK = b"\xff"
_BYTES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 9 else b for b in range(256)).translate(
    bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))
_FLUSH_WORDS = 1 << 20
_MAX_FILTER_BITS = 27
#: Suffixes that one group is meant to hold.
GROUP_SUFFIXES = 1 << 20


def _words(text: str | None) -> Iterator[list[bytes]]:
    """Words in order with a ``_BREAK`` between pieces, a part of a long text at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_BYTES)
    return (part.replace(_BREAK, b" \xff ").split() for part in W.byte_pieces(data, _BREAK))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language, and of all words under a null word."""
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(_BREAK, None)
            found = {**words, None: words.total()}
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.binary()),
                                              pa.array(found.values(), pa.int64())], ["lang", "word", "f"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for part in _words(text):
                counts.setdefault(lang, Counter()).update(part)
        if sum(map(len, counts.values())) > _FLUSH_WORDS:
            yield from rows()
    yield from rows()


def _member(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def _prefix_keys(lang: str, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
    """One hash for each suffix's first word, first two words and so on."""
    key = W.hashes([lang.encode()])[0]
    for column in columns:
        key = W.mix(key ^ column) + np.uint64(1)
        yield key


def _unique(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct suffixes in order, with the totals of their counts."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    first = np.flatnonzero(reduce(np.logical_or, (np.r_[True, c[1:] != c[:-1]] for c in columns)))
    return [c[first] for c in columns], np.add.reduceat(counts[order], first)


@dataclass
class SuffixGroups:
    """Which suffixes matter, and the groups that they belong to.

    ``frequent`` is a bit map of word hashes: words that it doesn't hold are rare. ``split`` has, for one word, two
    words and so on, the sorted keys of prefixes with too many suffixes for a group.
    """

    depth: int
    groups: int
    frequent: np.ndarray
    split: list[np.ndarray] = field(default_factory=list)

    def _is_frequent(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - (len(self.frequent) * 8).bit_length() + 1)
        return self.frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & np.uint8(1) == 1

    def _suffixes(self, hashes: np.ndarray) -> list[np.ndarray]:
        """One column for each word of the suffixes, 0 beyond a rare word or the end of a piece."""
        hashes = np.r_[np.where(self._is_frequent(hashes), hashes, 0), np.zeros(self.depth, np.uint64)]
        columns = [hashes[:-self.depth]]
        for i in range(1, self.depth):
            columns.append(np.where(columns[-1] != 0, hashes[i:i - self.depth], 0))
        kept = columns[1] != 0
        return [c[kept] for c in columns]

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[np.ndarray], np.ndarray]]:
        """Language, distinct suffixes and their counts, for about ``_FLUSH_WORDS`` words at a time."""
        found: dict[str, list[np.ndarray]] = {}
        size, end = 0, W.hashes([_BREAK], _SEED)[0]

        def flush() -> Iterator[tuple[str, list[np.ndarray], np.ndarray]]:
            for lang, parts in found.items():
                hashes = np.concatenate(parts)
                columns = self._suffixes(np.where(hashes == end, np.uint64(0), hashes))
                if len(columns[0]):
                    yield lang, *_unique(columns, np.ones(len(columns[0]), np.int64))
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for part in _words(text):
                    found.setdefault(lang, []).append(W.hashes([*part, _BREAK], _SEED))
                    size += len(part) + 1
                    if size >= _FLUSH_WORDS:
                        yield from flush()
                        size = 0
        yield from flush()

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the prefixes one word longer than the longest that are split."""
        for lang, columns, counts in self.batches(batches):
            keys = list(_prefix_keys(lang, columns))
            depth = len(self.split) + 1
            chosen = _member(self.split[-1], keys[depth - 2]) & (columns[depth - 1] != 0)
            if chosen.any():
                found, totals = _unique([c[chosen] for c in columns[:depth]], counts[chosen])
                yield _phrase_rows(lang, found, totals)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed suffixes for each group."""
        for lang, columns, counts in self.batches(batches):
            keys = list(_prefix_keys(lang, columns))
            key = keys[0]
            for split, here, longer in zip(self.split, keys, keys[1:]):
                key = np.where((key == here) & _member(split, here), longer, key)
            groups = (key % np.uint64(self.groups)).astype(np.int64)
            order = np.argsort(groups, kind="stable")
            edges = np.r_[0, np.flatnonzero(np.diff(groups[order])) + 1, len(order)]
            packed = [c[order] for c in [*columns, counts.view(np.uint64)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(edges) - 1), pa.string()), pa.array(groups[order][edges[:-1]]),
                 pa.array([b"".join(c[a:b].tobytes() for c in packed) for a, b in zip(edges, edges[1:])], pa.binary())],
                ["lang", "group", "suffixes"])

    def count(self, group: pa.Table, least: int) -> pa.Table:
        """Phrases of a group that occur at least ``least`` times; prefixes that were split are left out."""
        lang = group.column("lang")[0].as_py()
        parts = [np.frombuffer(s.as_buffer(), np.uint64).reshape(self.depth + 1, -1) for s in group.column("suffixes")]
        *columns, counts = np.concatenate(parts, axis=1)
        columns, counts = _unique(columns, counts.view(np.int64))
        found = []
        for depth, key in enumerate(_prefix_keys(lang, columns), 1):
            if depth > 1:
                first = np.flatnonzero(reduce(np.logical_or, (np.r_[True, c[1:] != c[:-1]] for c in columns[:depth])))
                totals = np.add.reduceat(counts, first)
                wanted = (totals >= least) & (columns[depth - 1][first] != 0)
                if depth <= len(self.split):
                    wanted &= ~_member(self.split[depth - 1], key[first])
                found.append(_phrase_rows(lang, [c[first][wanted] for c in columns[:depth]], totals[wanted]))
        return pa.Table.from_batches(found)


def _phrase_rows(lang: str, columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
    words = np.stack(columns, axis=1).view(np.int64).ravel()
    offsets = np.arange(len(counts) + 1, dtype=np.int32) * len(columns)
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()),
                                       pa.ListArray.from_arrays(pa.array(offsets), pa.array(words)), pa.array(counts)],
                                      ["lang", "words", "f"])


_PHRASES = "lang string, words array<bigint>, f bigint"


def _bit_map(words: DataFrame) -> np.ndarray:
    """Bits of the upper parts of all word hashes; its size has a fixed bound, beyond which it lets more rare words pass."""
    bits = max(15, min(_MAX_FILTER_BITS, (words.count() * 16).bit_length()))
    slot = F.shiftrightunsigned(F.xxhash64("word"), 64 - bits) + 1
    found = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in words.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator():
        found[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _split_keys(phrases: DataFrame) -> np.ndarray:
    """Keys of phrases of equal length. Those over the size of a group are fewer than groups."""
    rows = phrases.collect()
    keys = [list(_prefix_keys(r["lang"], [np.array([w], np.int64).view(np.uint64) for w in r["words"]]))[-1][0] for r in rows]
    return np.sort(np.array(keys, np.uint64))


def count_phrases(texts: DataFrame, words: DataFrame, max_words: int, least: int, scratch: Scratch,
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Columns lang, words (hashes) and f of every phrase of 2 to ``max_words`` words that occurs at least ``least`` times.

    ``texts`` has lang and text; ``words`` has lang, word and f of at least all words that occur as often.
    """
    total = words.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    plan = SuffixGroups(max_words, 2 * (total // group_suffixes) + 1, _bit_map(words))
    large = words.filter(F.col("f") > group_suffixes).select("lang", F.array(F.xxhash64("word")).alias("words"), "f")
    known = []
    while len(plan.split) < max_words - 1:
        keys = _split_keys(large)
        if not len(keys):
            break
        plan.split.append(keys)
        if len(plan.split) < max_words - 1:
            large = scratch.save(texts.mapInArrow(plan.extensions, _PHRASES).groupBy("lang", "words").agg(
                F.sum("f").alias("f")).filter(F.col("f") > group_suffixes), "split-phrases")
            known.append(large.filter(F.col("f") >= least))

    def count(group: pa.Table) -> pa.Table:
        return plan.count(group, least)

    dealt = texts.mapInArrow(plan.deal, "lang string, group bigint, suffixes binary")
    return reduce(DataFrame.union, [dealt.groupBy("lang", "group").applyInArrow(count, _PHRASES), *known])


def _inner_phrases(words: Column, max_words: int) -> Column:
    """The shorter phrases of at least two words within a phrase."""
    places = [(at, n) for n in range(2, max_words) for at in range(1, max_words - n + 2)]
    size = F.size(words)
    return F.filter(F.array(*[F.when((size > n) & (size >= at + n - 1), F.slice(words, at, n)) for at, n in places]),
                    lambda p: p.isNotNull())


def _scored(phrases: DataFrame) -> DataFrame:
    """Adds to phrases ``a``, and ``l``, ``r`` and ``score`` of the cut with the lowest score."""
    counts = phrases.select(F.col("lang").alias("of_lang"), F.col("words").alias("of_words"), F.col("f").alias("of_f"))
    cuts = phrases.filter(F.size("words") > 1).select(
        "lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    for side, part in (("l", F.slice("words", F.lit(1), F.col("k"))),
                       ("r", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))):
        cuts = cuts.withColumn("part", part).join(
            counts, (F.col("lang") == F.col("of_lang")) & (F.col("part") == F.col("of_words"))).withColumnRenamed(
            "of_f", side).drop("of_lang", "of_words", "part")
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    return cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "cut.l", "cut.r", "cut.score")


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 4, least: int = 30,
                 covered_percent: int = 80, top: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank (from 1), phrase, a, l, r, n and score.

    Phrases have 2 to ``max_words`` words, don't reach across punctuation or line breaks, and occur ``a`` times, at least
    ``least``. Cut in two, with parts that occur ``l`` and ``r`` times, a phrase scores 2000000 a / (l + r), rounded down; its lowest
    cut counts. A phrase is left out if a longer one that holds it occurs at least ``covered_percent`` percent as often.
    Equal scores are ordered by ``a``, then by phrase. ``n`` counts all words of the language.

    Only A-Z are lower-cased. Null and empty texts have no words, and texts without a language are one of their own, ``und``.
    Repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN)).alias("lang"), docs[text_col].alias("text"))
    counted = scratch.save(texts.mapInArrow(_count_words, "lang string, word binary, f bigint").groupBy("lang", "word").agg(
        F.sum("f").alias("f")).filter(F.col("word").isNull() | (F.col("f") >= least)), "words").withColumn(
        "word", F.col("word").cast("string"))
    words = counted.filter("word is not null")
    phrases = scratch.save(count_phrases(texts, words, max_words, least, scratch, group_suffixes).union(
        words.select("lang", F.array(F.xxhash64("word")), "f")), "phrases")

    longer = phrases.select("lang", F.explode(_inner_phrases(F.col("words"), max_words)).alias("words"), "f").groupBy(
        "lang", "words").agg(F.max("f").alias("longer"))
    scored = _scored(phrases).join(longer, ["lang", "words"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Words are looked up for the phrases that may be among the best; ties stay in until their order is known.
    chosen = scratch.save(scored.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).drop("rank"), "best-phrases")
    spelled = (chosen.select("lang", "words", F.posexplode("words").alias("at", "hash"))
               .join(words.select("lang", F.xxhash64("word").alias("hash"), "word"), ["lang", "hash"])
               .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("spelled")))
    totals = counted.filter("word is null").select("lang", F.col("f").alias("n"))
    named = chosen.join(spelled, ["lang", "words"]).withColumn("phrase", F.array_join("spelled", " ")).join(totals, "lang")
    return named.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).filter(
        F.col("rank") <= top).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language of ``documents`` in ``folder``."""
    return find_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
