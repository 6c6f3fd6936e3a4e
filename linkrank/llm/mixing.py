"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queue up, source after source served
in parallel: a document's virtual finish time is the number of words its source
has sent up to and including it, divided by the source's target.  The mix is
the global order of finish times, cut at the total budget.  A source whose
target exceeds its size queues its documents again, up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.rows import numbered_rows
from linkrank.llm.words import words
from linkrank.operators.iterative import Scratch

_ROWS_PER_SLICE = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """source, source_size and target (double) for one row per source.

    Sources in code point order, null last, take the weights in turn.  They share
    ``share`` of all words by weight, but none gets more than ``max_repeats`` times
    its size; what is over goes to the others by weight, until none is above.
    Sources are ordered by the level at which they are full: all up to some place
    in that order are full, and the rest share what is left."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    by_level = Window.orderBy("level", F.col("source").isNull(), "source")
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    limit = max_repeats * F.col("source_size")
    left = F.greatest(F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(limit).over(earlier), F.lit(0)),
                      F.lit(0.0))
    return (sizes.withColumn("weight", weight).withColumn("level", limit / F.col("weight"))
            .withColumn("fair", left / F.sum("weight").over(later))
            .withColumn("open_fair", F.max(F.when(F.col("fair") <= F.col("level"), F.col("fair"))).over(everywhere))
            .select("source", "source_size",
                    F.when((F.col("fair") > F.col("level")) | F.col("open_fair").isNull(), limit.cast("double"))
                    .otherwise(F.col("open_fair") * F.col("weight")).alias("target")))


def _running(rows: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add the running sum of ``value`` within ``keys[:-1]``, whose rows are cut
    into slices by ``keys[-1]`` in the wanted order; no slice need hold many rows."""
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    slices = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(k).alias(f"_{k}") for k in keys],
                         F.coalesce(F.sum("_sum").over(slices), F.lit(0)).alias("_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(name, F.sum(value).over(inside)).join(starts, same)
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before", *[f"_{k}" for k in keys]))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0,
                max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """doc_id, size, source_size, target and taken for every row of ``docs``.

    Takes ``doc_id``, ``source`` and ``text``; a document's size is its number of
    words, 0 for a null text.  ``taken`` counts the words that the mix takes from
    it: its size times the copies taken.  The shuffle depends on ``seed`` and the
    ids, and on the texts of rows that repeat an id or have none, so reruns agree.
    An empty table gives no rows."""
    rows = docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row"))
    return _mixed_rows(rows, weights, share, max_repeats, seed).drop("row")


def _mixed_rows(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0,
                max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """The result of mix_sources with ``row``, a column of ``docs`` that tells its rows apart."""
    scratch = Scratch(docs.sparkSession, "mix")
    text = F.col("text").cast("string")
    sized = scratch.keep(docs.select("row", "doc_id", F.col("source").cast("string").alias("source"),
                                     F.size(words(text)).cast("bigint").alias("size"), F.xxhash64(text).alias("text_hash")))
    totals = sized.agg(F.count(F.lit(1)), F.sum("size")).first()
    slices, budget = 1 + totals[0] // _ROWS_PER_SLICE, (totals[1] or 0) * share
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.keep(source_targets(sizes, weights, share, max_repeats)).withColumnRenamed("source", "_source")

    shuffled = (sized.withColumn("place", F.xxhash64(F.coalesce("doc_id", "text_hash"), F.lit(seed)))
                .withColumn("slice", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * slices).cast("bigint")))
    order = [F.col("place"), F.col("doc_id"), F.col("size"), F.col("text_hash")]
    queued = scratch.keep(_running(shuffled, ["source", "slice"], order, "size", "sent")
                          .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "slice", "source"))

    copies = (queued.where("size > 0 AND target > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
              .withColumn("finish", (F.col("copy") * F.col("source_size") + F.col("sent")) / F.col("target"))
              .select("row", "size", "finish", "place", "doc_id", "text_hash", F.lit(0).alias("mix"),
                      F.floor(F.col("finish") * slices).cast("bigint").alias("slice")))
    taken = (_running(copies, ["mix", "slice"], [F.col("finish"), *order], "size", "mixed")
             .where(F.col("mixed") <= budget).groupBy("row").agg(F.sum("size").alias("taken")))
    return (queued.join(taken, "row", "left")
            .select("row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that mix_sources takes, each as often as it takes them.

    Texts without words are not drawn."""
    rows = numbered_rows(docs)
    mixed = _mixed_rows(rows.select("row", *[F.col("doc")[c].alias(c) for c in ("doc_id", "source", "text")]), **options)
    drawn = mixed.where("taken > 0").select("row", F.expr("int(taken div size)").alias("times"))
    return rows.join(drawn, "row").select(F.explode(F.array_repeat("doc", F.col("times"))).alias("doc")).select("doc.*")
