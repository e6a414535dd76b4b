"""Choice of the labelled rows that a classifier is trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_value: Column) -> Column:
    """Whether a row belongs to the fixed quarter that is kept from training."""
    return F.coalesce(F.crc32(id_value.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, chosen by a hash of their id; all rows of rarer labels."""
    labelled = rows.filter(rows[label_col].isNotNull())
    sizes = labelled.groupBy(labelled[label_col].cast("string").alias("label")).count().filter(F.col("count") > per_label)
    chosen = F.lit(True)
    for row in sizes.collect():
        share = F.pmod(F.xxhash64(F.lit("sample"), labelled[id_col]), F.lit(row["count"])) < per_label
        chosen = F.when(labelled[label_col].cast("string") == row["label"], share).otherwise(chosen)
    return labelled.filter(chosen)
