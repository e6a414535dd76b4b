"""Preparation of text corpora for training language models: de-duplication, filters,
classification, tokenization and sharding of document tables as Spark jobs."""
