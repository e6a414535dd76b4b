"""Languages of documents, as mixtures.

A text is seen as letter n-grams drawn from several languages at once. Expectation-maximisation finds the
proportions that make its n-grams likeliest; a language stays in the set only if it raises the log-likelihood by more
than a penalty that grows with the text's length (the Bayesian information criterion).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm.sampling import held_out, labelled_sample

UNKNOWN = "und"
#: About this many labelled documents of each language are learned from.
SAMPLE_DOCS = 2000
_NGRAM = 3
_BINS = 1 << 16
_PIECE_CHARS = 1 << 20
_ROUNDS = 30


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter n-grams of a text and how often each occurs.

    Letters are lower-cased; all between two words counts as one blank. A text without letters has none.
    """
    total: np.ndarray | None = None
    for start in range(0, len(text or ""), _PIECE_CHARS):
        codes = np.frombuffer(text[start:start + _PIECE_CHARS + _NGRAM - 1].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letters = np.where(_LETTERS[codes], codes, 32).astype(np.uint64)
        letters = np.concatenate([[32], letters, [32]]).astype(np.uint64)
        letters = letters[np.r_[True, (letters[1:] != 32) | (letters[:-1] != 32)]]
        if len(letters) < _NGRAM:
            continue
        grams = np.zeros(len(letters) - _NGRAM + 1, np.uint64)
        for i in range(_NGRAM):
            grams = grams * np.uint64(0x1F35BD3F) + letters[i:len(letters) - _NGRAM + 1 + i]
        bins = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        counts = np.bincount(bins.astype(np.int64), minlength=_BINS)
        total = counts if total is None else total + counts
    if total is None:
        return np.zeros(0, np.int64), np.zeros(0)
    found = np.flatnonzero(total)
    return found, total[found].astype(float)


#: Whether each code point is a letter by its Unicode category.
_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


@dataclass
class LanguageModel:
    """N-gram probabilities: one row per hash bin, one column per language."""

    languages: list[str]
    probabilities: np.ndarray
    penalty: float = 1.0

    def _fit(self, likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions by expectation-maximisation, and the log-likelihood they reach."""
        share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(_ROUNDS):
            mixed = likelihood @ share
            new = share * ((counts / mixed) @ likelihood) / counts.sum()
            done = np.abs(new - share).max() < 1e-3
            share = new
            if done:
                break
        return share, float(counts @ np.log(likelihood @ share))

    def mixture(self, text: str | None) -> dict[str, float]:
        """Languages of a text with their proportions, largest first; empty if it has no letters."""
        bins, counts = ngram_counts(text)
        if not len(bins) or not self.languages:
            return {}
        likelihood, chosen = self.probabilities[bins], np.arange(len(self.languages))
        share, fit = self._fit(likelihood, counts)
        cost = self.penalty * np.log(counts.sum() + 1) / 2
        while len(chosen) > 1:
            rest = np.delete(np.arange(len(chosen)), share.argmin())
            fewer, fewer_fit = self._fit(likelihood[:, chosen[rest]], counts)
            if fit - fewer_fit > cost:
                break
            chosen, share, fit = chosen[rest], fewer, fewer_fit
        order = sorted(zip(-share, chosen))
        return {self.languages[i]: float(-s) for s, i in order}


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn n-gram probabilities from labelled documents, about ``sample_docs`` of each language.

    Rows without a label or text are left out. Counts are added up per language on the executors.
    """
    sample = labelled_sample(docs.filter(docs[text_col].isNotNull()), lang_col, id_col, sample_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                bins, counts = ngram_counts(text)
                sums.setdefault(lang, np.zeros(_BINS))[bins] += counts
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)),
                                              pa.array(total[found])], ["lang", "bin", "n"])

    counts = sample.select(sample[lang_col].cast("string"), sample[text_col]).mapInArrow(
        count, "lang string, bin int, n double").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((_BINS, len(languages)), 0.05)
    table[counts["bin"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, table / table.sum(axis=0))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language`` (that of the largest proportion), ``score`` (the proportion) and ``languages`` (the whole set).

    Null texts and texts without letters are ``und`` with score 0 and an empty set. So is every text if the model knows
    no language.
    """
    def batch(texts: pa.Array) -> pa.Array:
        found = [model.mixture(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([next(iter(m), UNKNOWN) for m in found], pa.string()),
             pa.array([min(1.0, next(iter(m.values()), 0.0)) for m in found], pa.float64()),
             pa.array([list(m) for m in found], pa.list_(pa.string()))], ["language", "score", "languages"])

    return F.arrow_udf(batch, "language string, score double, languages array<string>")(text)


def has_letters(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], pa.bool_())

    return F.arrow_udf(batch, "boolean")(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents`` in ``folder``, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", F.col("l.language").alias("lang_pred"), "l.score", "l.languages")


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    wanted: list[str] | None = None) -> DataFrame:
    """``docs`` whose language is known and, if ``wanted`` is given, in that list.

    The model is learned from the labelled rows of ``docs``. Texts that are null or have no letters go. If no row is
    labelled, no language can be told: all texts with letters stay, unless ``wanted`` is given, which then fits none.
    """
    model = learn_languages(docs, text_col, lang_col, id_col)
    if wanted is None and not model.languages:
        return docs.filter(has_letters(docs[text_col]))
    language = identify(docs[text_col], model)["language"]
    return docs.filter(language != UNKNOWN if wanted is None else language.isin(wanted))
