"""Reports over a ranking state: ordering, top k, titles and rank shares.

Top-k reports sort per partition and merge k rows per partition (Spark plans
``orderBy(...).limit(k)`` as TakeOrderedAndProject), so they never sort the
whole state; only the k winners meet the title dictionary, as a broadcast of
k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import patterns as P
from linkrank.functions import text as X
from linkrank.operators.iterative import Scratch
from linkrank.operators.ordering import rank_order, running_in_groups, significant, with_positions

TOP_K = 300
TIE_DIGITS = 9  # ranks that agree in so many significant digits are the same


def sorted_ranks(state: DataFrame) -> DataFrame:
    """(page_id, pagerank, position) of every row, highest rank first."""
    return with_positions(state.select("page_id", "pagerank"), rank_order())


def top_ranks(state: DataFrame, k: int = TOP_K, digits: int | None = None) -> DataFrame:
    """The first k rows of sorted_ranks.

    With ``digits``, ranks that agree in so many significant digits tie, so that
    the order in which they were summed doesn't matter."""
    order = rank_order()
    if digits:
        order = [significant(F.col("pagerank"), digits).desc_nulls_last(), order[1]]
    top = state.select("page_id", "pagerank").orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def placed_ranks(state: DataFrame, digits: int = TIE_DIGITS) -> DataFrame:
    """(page_id, pagerank, position) of every row, where ranks that agree in so many
    significant digits tie and pages without a rank come last."""
    rows = state.select("page_id", "pagerank", significant(F.col("pagerank"), digits).alias("_rank"))
    return with_positions(rows, [F.col("_rank").desc_nulls_last(), F.col("page_id").asc()]).drop("_rank")


def compare_tops(first: DataFrame, second: DataFrame, k: int = TOP_K) -> DataFrame:
    """The pages among the k first of either of two placed_ranks, with what both say of them.

    Returns page_id, and pagerank and position as first_ and second_ columns, null
    where a ranking lacks the page.  Only the 2k pages at most are joined."""
    tops = first.where(F.col("position") <= k).select("page_id").unionByName(
        second.where(F.col("position") <= k).select("page_id")).distinct()
    for name, ranks in (("first", first), ("second", second)):
        of_tops = ranks.join(F.broadcast(tops.select("page_id")), "page_id", "left_semi")
        tops = tops.join(of_tops.select("page_id", F.col("pagerank").alias(f"{name}_pagerank"),
                                        F.col("position").alias(f"{name}_position")), "page_id", "left")
    return tops


def distinct_titles(titles: DataFrame) -> DataFrame:
    """Distinct (page_id, title) pairs."""
    return titles.select("page_id", "title").distinct()


def attach_titles(top: DataFrame, titles: DataFrame) -> DataFrame:
    """(title, pagerank, position): each top page matched to its distinct
    titles; a page without a title is dropped and not replaced."""
    matched = titles.select("page_id", "title").join(F.broadcast(top), "page_id", "inner")
    return matched.select("title", "pagerank", "position").distinct()


def top_pages(state: DataFrame, titles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The titled report of the k highest-ranked pages, in rank order."""
    return attach_titles(top_ranks(state, k), titles).orderBy("position", "title")


def rank_positions(state: DataFrame) -> DataFrame:
    """Rows with a rank: position with gaps (rank_pos), without gaps
    (dense_pos), percentile and decile of the order rank desc, page_id asc."""
    ranked = state.select("page_id", "pagerank").where(F.col("pagerank").isNotNull())
    pos = with_positions(ranked, rank_order())
    m = ranked.agg(F.count(F.lit(1)).cast("long")).scalar()
    ties = pos.groupBy("pagerank").agg(F.min("position").alias("rank_pos"))
    ties = with_positions(ties.withColumn("page_id", F.lit(0)), rank_order(), name="dense_pos").drop("page_id")
    q = F.floor(m / 10)
    r = m - q * 10
    p = F.col("position")
    decile = (F.when(p <= r * (q + 1), F.floor((p - 1) / (q + 1)) + 1)
              .otherwise(r + F.floor(F.try_divide(p - 1 - r * (q + 1), q)) + 1))
    out = pos.join(ties, "pagerank")
    return out.select(
        "page_id", "pagerank", F.col("rank_pos").cast("long"), F.col("dense_pos").cast("long"),
        F.when(m == 1, F.lit(0.0)).otherwise((F.col("rank_pos") - 1) / (m - 1)).alias("pct"),
        decile.cast("int").alias("decile"))


def cumulative_rank_share(state: DataFrame) -> DataFrame:
    """(page_id, pagerank, position, share): running share of the total rank."""
    ranked = state.select("page_id", "pagerank").where(F.col("pagerank").isNotNull())
    total = ranked.agg(F.sum("pagerank")).scalar()
    pos = with_positions(ranked, rank_order(), running_sum="pagerank")
    return pos.select("page_id", "pagerank", "position",
                      (F.col("running_pagerank") / total).alias("share"))


def _place(rows: DataFrame, value: str, name: str, group: str = "step") -> DataFrame:
    """Add ``name``: 1 + the number of rows of the same ``group`` with a larger ``value``.

    Rows with equal values are counted before they are put in order."""
    values = running_in_groups(rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")), [group], [F.col(value).desc()],
                               "_n", "_upto")
    return rows.join(values.select(group, value, (F.col("_upto") - F.col("_n") + 1).alias(name)), [group, value])


def rank_drift(states: DataFrame) -> DataFrame:
    """Pages whose position changed from one step to the next.

    Takes (step, page_id, pagerank) of successive steps; of a page's rows in a step
    the highest rank counts, and pages without one have no position.  Returns step,
    page_id, previous_position, position, change (positive if the page rose) and
    change_rank, the page's place in the step by the size of its change."""
    scratch = Scratch(states.sparkSession, "rank-drift")
    ranked = (states.where("pagerank IS NOT NULL").groupBy("step", "page_id").agg(F.max("pagerank").alias("pagerank"))
              .withColumn("pagerank", significant(F.col("pagerank"), TIE_DIGITS)))
    placed = scratch.keep(_place(scratch.keep(ranked), "pagerank", "position").select("step", "page_id", "position"))
    before = placed.select((F.col("step") + 1).alias("step"), "page_id", F.col("position").alias("previous_position"))
    moved = (placed.join(before, ["step", "page_id"]).withColumn("change", F.col("previous_position") - F.col("position"))
             .where("change != 0").withColumn("size", F.abs("change")))
    return _place(scratch.keep(moved), "size", "change_rank").select(
        F.col("step").cast("int"), "page_id", "previous_position", "position", "change", "change_rank")


def rank_sources(top: DataFrame, state: DataFrame, before: DataFrame) -> DataFrame:
    """Which pages the rank of the ``top`` pages (page_id, position) comes from.

    ``state`` has the links of every page and ``before`` the ranks (page_id, pagerank)
    that the last step started from.  Returns page_id, position, source_id, contribution,
    share (of all that the page receives) and source_position, largest contribution first.
    ``top`` is a short list; each of its pages may have any number of sources."""
    links = state.select(F.col("page_id").alias("source_id"), F.size("links").alias("_n"), F.explode("links").alias("page_id"))
    given = (links.join(F.broadcast(top.select("page_id", "position")), "page_id")
             .join(before.where("pagerank IS NOT NULL").select(F.col("page_id").alias("source_id"), "pagerank"), "source_id")
             .select("page_id", "position", "source_id", (F.col("pagerank") / F.col("_n")).alias("contribution")))
    given = Scratch(state.sparkSession, "rank-sources").keep(given.withColumn("_value", significant(F.col("contribution"), TIE_DIGITS)))
    totals = given.groupBy("page_id").agg(F.sum("contribution").alias("_total"))
    return (_place(given, "_value", "source_position", "page_id").join(F.broadcast(totals), "page_id")
            .select("page_id", "position", "source_id", "contribution", (F.col("contribution") / F.col("_total")).alias("share"),
                    "source_position"))


def category_top_pages(raw_links: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked pages of every category.

    Takes the raw links (page_id, title, raw_links) of all articles and (page_id,
    pagerank); pages without a rank come last.  Returns category, page_id, title,
    pagerank, position and pages, the size of the category; a page with several
    titles has a row for each."""
    body = F.transform("raw_links", lambda x: X.trim_low(F.substring_index(x, "|", 1)))
    names = F.transform(body, lambda x: X.trim_low(F.regexp_extract(x, P.CATEGORY, 1)))
    scratch = Scratch(raw_links.sparkSession, "categories")
    articles = scratch.keep(raw_links.select("page_id", "title", F.array_distinct(names).alias("names")))
    members = scratch.keep(articles.select("page_id", F.explode("names").alias("category")).where("category != ''").distinct())
    # Spark keeps each task's k best rows of a category before it brings them together
    best = Window.partitionBy("category").orderBy(significant(F.col("pagerank"), TIE_DIGITS).desc_nulls_last(), "page_id")
    first = (members.join(ranks.select("page_id", "pagerank"), "page_id", "left")
             .withColumn("position", F.row_number().over(best)).where(F.col("position") <= k))
    sizes = members.groupBy("category").agg(F.count(F.lit(1)).alias("pages"))
    return (first.join(sizes, "category").join(articles.select("page_id", "title").distinct(), "page_id")
            .select("category", "page_id", "title", "pagerank", "position", "pages"))
