"""Global positions and running sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned on the sort key, each partition
is sorted locally, and a tiny table of per-partition row counts (one row per
partition, so its size is bounded by the partition count, not by the data)
gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.iterative import Scratch

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   running_sum: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 1-based global ``name`` column in the order ``order``.

    With ``running_sum`` set to a numeric column name, also add
    ``running_<col>``: the sum of that column over all rows up to and
    including this one in the same order."""
    spark = df.sparkSession
    scratch = Scratch(spark, "positions")
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # stored, because a range partitioning that runs twice may sample other bounds
    ranged = scratch.keep(df.repartitionByRange(p, *order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_local", F.monotonically_increasing_id()
                                      - F.shiftleft(F.col("_part").cast("long"), _PART_BITS) + 1))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum:
        aggs.append(F.sum(running_sum).alias("_s"))
    sizes = ranged.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")]
    if running_sum:
        offs.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_soffset"))
    offsets = sizes.select("_part", *offs)
    out = ranged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    if running_sum:
        w = (Window.partitionBy("_part").orderBy("_local")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(f"running_{running_sum}", F.col("_soffset") + F.sum(running_sum).over(w))
    return out.drop("_part", "_local", "_offset", "_soffset")


def running_in_groups(df: DataFrame, group: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to and
    including this one in ``order``.  ``group`` columns hold no nulls.

    All groups share one range partitioning, so a group with a large share of the rows
    spans several tasks.  Each partition has at most one group that began before it,
    and what such groups bring along fits a table with one row per partition."""
    spark = df.sparkSession
    p = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = Scratch(spark, "groups").keep(
        df.repartitionByRange(p, *group, *order).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
               .withColumn("_before", F.sum("_sum").over(earlier)).where("_before IS NOT NULL").drop("_sum"))
    return (ranged.withColumn(name, F.sum(value).over(inside)).join(F.broadcast(carried), ["_part", *group], "left")
            .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_part", "_before"))


def significant(value: Column, digits: int) -> Column:
    """``value`` rounded to so many significant digits, null for null."""
    return F.when(value.isNotNull(), F.format_string(f"%.{digits - 1}e", value).cast("double"))


def rank_order() -> list[Column]:
    """pagerank descending with NULLs last, ties by page_id ascending."""
    return [F.col("pagerank").desc_nulls_last(), F.col("page_id").asc()]
