"""Record-level data quality over raw JSON log lines.

These operate on log lines read as text (one row per line, with ``source_path`` and
``app_id``), so that the exact stored text of each record is available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logshelf.sources.schema import PARTITION_COLUMNS


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


def is_json_object(line: Column) -> Column:
    """True when the whole line is exactly one JSON object.

    The line is parsed as the only element of an array. Behind the array stands the line's hash, which is lost
    if anything in the line ends the array early.
    """
    mark = F.xxhash64(line)
    wrapped = F.from_json(F.concat(F.lit('{"r":['), line, F.lit('],"z":'), mark.cast("string"), F.lit("}")),
                          "r array<string>, z bigint")
    return F.coalesce(line.rlike(r"^\s*\{") & (wrapped["z"] == mark) & (F.size(wrapped["r"]) == 1), F.lit(False))


def dedup_records(lines: DataFrame) -> DataFrame:
    """Distinct (app_id, line) JSON records with the number of copies across all files.

    Compaction files and double delivery repeat records; grouping on the exact text
    collapses them. The aggregate combines map-side, so a hot application's copies
    are counted in parallel.
    """
    records = lines.filter(~is_blank(F.col("value")) & is_json_object(F.col("value")))
    return records.groupBy("app_id", F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("copies"))


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, malformed) non-blank lines; blank lines are in neither."""
    body = lines.filter(~is_blank(F.col("value")))
    ok = is_json_object(F.col("value"))
    return body.filter(ok), body.filter(~ok)


def quarantine(lines: DataFrame, root_dir: str) -> DataFrame:
    """Malformed lines with their source: root_dir, rel_path, app_id and the line text."""
    _, bad = split_malformed(lines)
    return bad.select(F.lit(root_dir).alias("root_dir"), F.col("source_path").alias("rel_path"),
                      "app_id", F.col("value").alias("line"))


def reserved_fields(lines: DataFrame) -> DataFrame:
    """(rel_path, field) for top-level record keys that clash with the partition columns."""
    records = lines.filter(~is_blank(F.col("value")) & is_json_object(F.col("value")))
    keys = records.select(F.col("source_path").alias("rel_path"),
                          F.explode(F.json_object_keys("value")).alias("key"))
    return (keys.select("rel_path", F.lower("key").alias("field"))
            .filter(F.col("field").isin(*PARTITION_COLUMNS)).distinct())
