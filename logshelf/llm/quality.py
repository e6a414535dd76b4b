"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logshelf.llm.sampling import held_out, labelled_sample

#: About this many labelled documents of each class are learned from.
SAMPLE_DOCS = 5000
STATISTICS = ("length", "word_length", "letters", "capitals", "digits", "signs", "line_words", "distinct_words",
              "repeated_neighbours", "words_with_signs")
_SIGNS = re.compile(rb"[^\sA-Za-z0-9.,;:'\"?()\x80-\xff-]")
_END_SIGN = re.compile(rb"[!-+/<-@\[-`{-~]{2}(?=\s|$)| [!-+/<-@\[-`{-~](?=\s|$)")


def document_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``, transformed towards normal distributions; an empty text has zeros."""
    if not text or not text.strip():
        return [0.0] * len(STATISTICS)
    data = text.encode("utf-8", "replace")
    words = data.split()
    n, chars = len(words), len(text)
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small, digits = codes[65:91].sum(), codes[97:123].sum(), codes[48:58].sum()
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    shares = [(capitals + small + codes[0xC0:].sum()) / chars, capitals / (capitals + small + 1), digits / chars,
              len(_SIGNS.findall(data)) / chars]
    return [float(np.log1p(n)), float(np.log(chars / n)), *(float(np.sqrt(s)) for s in shares),
            float(np.log1p(n / (codes[10] + 1))), float(np.log(len(set(words))) / np.log(n + 1)),
            float(np.sqrt(neighbours / n)), float(np.sqrt(len(_END_SIGN.findall(data)) / n))]


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions over standardised statistics, with their Cholesky factors.

    Each class covariance is drawn towards the pooled one, and that towards the unit matrix, so small classes and
    constant statistics keep it invertible.
    """

    mean: np.ndarray
    scale: np.ndarray
    centres: list[np.ndarray]
    inverse_factors: list[np.ndarray]
    offsets: list[float]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, pooled: float = 0.3, unit: float = 0.05) -> QuadraticDiscriminant:
        """Fit to rows of statistics with labels 0 and 1; both must occur."""
        if set(np.unique(labels)) != {0, 1}:
            raise ValueError("labelled rows of both classes are needed to learn quality")
        mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        groups = [((rows - mean) / scale)[labels == k] for k in (0, 1)]
        centres = [g.mean(axis=0) for g in groups]
        spreads = [(g - c).T @ (g - c) / len(g) for g, c in zip(groups, centres)]
        shared = sum(s * len(g) for s, g in zip(spreads, groups)) / len(rows)
        factors = [np.linalg.cholesky((1 - unit) * ((1 - pooled) * s + pooled * shared) + unit * np.eye(len(mean)))
                   for s in spreads]
        offsets = [float(np.log(len(g) / len(rows)) - np.log(np.diag(f)).sum()) for g, f in zip(groups, factors)]
        return cls(mean, scale, centres, [np.linalg.inv(f) for f in factors], offsets)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the two log-densities."""
        rows = (rows - self.mean) / self.scale
        bad, good = (o - (((rows - c) @ f.T) ** 2).sum(axis=1) / 2
                     for c, f, o in zip(self.centres, self.inverse_factors, self.offsets))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _statistics_column(text: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([document_statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64())),
                       "array<double>")(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> QuadraticDiscriminant:
    """Learn from the documents that have a label, about ``sample_docs`` of each class.

    Null and blank texts count with their zero statistics; documents without a label of 0 or 1 are left out.
    """
    marks = labels.filter(labels[label_col].isin(0, 1)).select(labels[id_col].alias("_id"), labels[label_col].alias("_label"))
    sample = labelled_sample(marks, "_label", "_id", sample_docs)
    # The sample's size is bounded by its two classes, so the texts needn't be shuffled to meet it.
    sample = F.broadcast(sample)
    rows = docs.join(sample, docs[id_col] == sample["_id"]).select("_label", _statistics_column(docs[text_col]).alias("x"))
    found = rows.collect()
    return QuadraticDiscriminant.fit(np.array([r["x"] for r in found]), np.array([r["_label"] for r in found]))


def score_quality(text: Column, model: QuadraticDiscriminant) -> Column:
    """Probability that a text is good, 0 to 1; null and blank texts are scored by their zero statistics."""
    def batch(texts: pa.Array) -> pa.Array:
        rows = [document_statistics(t) for t in texts.to_pylist()]
        return pa.array(model.score(np.array(rows).reshape(-1, len(STATISTICS))), pa.float64())

    return F.arrow_udf(batch, "double")(text)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every row of ``documents`` in ``folder``, learned from ``labels`` that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score_quality(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
