"""Turns a table of raw documents into token ids for training a language model.

Each stage takes the session, the documents that the stage before kept, and the folder of the input tables. All but the
last return the same columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logshelf.llm import bpe, decontamination, language, passages, simhash
from logshelf.llm.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: null texts and texts without letters."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document already holds."""
    return passages.drop_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold items of the ``benchmark`` table in the folder."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return bpe.tokenize(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark items", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``, each written before the next one reads it.

    A stage's table is removed once the next one is written.
    """
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
        scratch.drop(before)
    return docs
