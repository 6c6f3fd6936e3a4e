"""Per-key sequence operations that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(ts)`` puts all rows of a key into one
task; in the edit feed one page or one editor may hold a large share of all
rows.  These helpers order rows within (key, time bucket) groups instead and
carry the boundary values between consecutive buckets of a key through a
small table with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def time_bucket(ts: Column, micros: int = HOUR_MICROS) -> Column:
    """A bucket number that grows with ``ts`` (time-zone independent)."""
    return F.floor(F.unix_micros(ts) / F.lit(micros))


def previous_values(df: DataFrame, key: list[str], order: list[str], values: list[str],
                    bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each column in ``values``: its value on the
    previous row of the same key in ``order`` (NULL on the first row).

    ``bucket`` must not decrease along ``order`` within a key."""
    w = Window.partitionBy(*key, "_bucket").orderBy(*order)
    d = df.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(w))
    for v in values:
        d = d.withColumn(prefix + v, F.lag(v).over(w))
    last = (d.groupBy(*key, "_bucket")
            .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last")))
    carry = last.select(*key, "_bucket",
                        F.lag("_last").over(Window.partitionBy(*key).orderBy("_bucket")).alias("_carry"))
    d = d.join(carry, [*key, "_bucket"], "left")
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_rn") == 1, F.col("_carry").getField(v))
                         .otherwise(F.col(prefix + v)))
    return d.drop("_bucket", "_rn", "_carry")


def running_sum(df: DataFrame, key: list[str], order: list[str], value: str, bucket: Column,
                name: str = "running") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key up to
    and including this one in ``order``."""
    w = (Window.partitionBy(*key, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = df.withColumn("_bucket", bucket).withColumn("_within", F.sum(value).over(w))
    totals = d.groupBy(*key, "_bucket").agg(F.sum(value).alias("_total"))
    before = (Window.partitionBy(*key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*key, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    d = d.join(offsets, [*key, "_bucket"], "left")
    return d.withColumn(name, F.col("_offset") + F.col("_within")).drop("_bucket", "_within", "_offset")


def latest_before(lookups: DataFrame, events: DataFrame, key: list[str], order: list[str], value: str,
                  bucket: Column) -> DataFrame:
    """The rows of ``lookups`` with ``value``, that of the latest of ``events`` with the
    same key which comes before the row in ``order``; NULL if there is none.

    An event at the very place of a row doesn't count.  ``value`` is never NULL in
    ``events``, and ``bucket`` must not decrease along ``order`` within a key."""
    rows = (lookups.withColumn("_event", F.lit(False))
            .unionByName(events.select(*key, *order, value).withColumn("_event", F.lit(True)), allowMissingColumns=True)
            .withColumn("_bucket", bucket))
    inside = (Window.partitionBy(*key, "_bucket").orderBy(*order, "_event")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*key, "_bucket").agg(F.max_by(value, F.when(F.col("_event"), F.struct(*order))).alias("_last"))
    carry = last.select(*key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (rows.withColumn("_within", F.last(value, ignorenulls=True).over(inside)).where("NOT _event")
            .join(carry, [*key, "_bucket"], "left").withColumn(value, F.coalesce("_within", "_carry"))
            .drop("_event", "_bucket", "_within", "_carry"))
