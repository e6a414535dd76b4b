"""A key that tells the rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Struct ``(id, copy)`` that is the same for rows with equal id and text only.

    ``copy`` is 0 throughout if no id occurs twice; else it is a hash of the text.
    """
    repeated = docs.groupBy(docs[id_col]).count().filter("count > 1").limit(1).count()
    copy = F.xxhash64(docs[text_col]) if repeated else F.lit(0).cast("bigint")
    return F.struct(docs[id_col].alias("id"), copy.alias("copy"))
