"""Numbers that tell the rows of a table of documents apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iterative import Scratch

NO_ID = -2 ** 63  # stands for a missing doc_id where a column can't hold nulls


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``row``, a number that no other row has, and ``doc``, all columns of the row.

    The number is the doc_id if every row has one of its own.  Otherwise rows are
    numbered in table order and stored, so that a row keeps its number however often
    the result is read."""
    own = F.col("doc_id").cast("bigint")
    shared = docs.groupBy(own.alias("row")).count().where("row IS NULL OR count > 1")
    if shared.isEmpty():
        return docs.select(own.alias("row"), F.struct("*").alias("doc"))
    return Scratch(docs.sparkSession, "numbered-rows").keep(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
