"""Approximate statistics of the link graph and Monte Carlo ranks.

The sketches are Spark's own: Theta sketches, frequent items and the
Greenwald-Khanna quantile summary.  All merge partial states of bounded size
map-side, so no report here shuffles the link mentions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iterative import Scratch, narrow
from linkrank.operators.rank import DAMPING, ITERATIONS

QUANTILES = [0.5, 0.9, 0.99, 0.999]
SKETCH_BITS = 18  # a sketch keeps up to 2^18 hashes: 2 MB, 0.2% standard error
TRACKED_ITEMS = 50_000  # counts are off by less than 0.0001 of all mentions


def approx_distinct_link_targets(linked: DataFrame) -> DataFrame:
    """Estimated distinct link texts of linked pages, and how many of them are titles.

    One pass sketches the texts and the titles; the sketches' intersection tells
    how many texts are titles."""
    title, text = F.when(F.col("pos") == 0, F.col("name")), F.when((F.col("pos") > 0) & (F.col("name") != ""), F.col("name"))
    sketches = (linked.select(F.posexplode(F.concat(F.array("title"), "outlinks")).alias("pos", "name"))
                .agg(F.theta_sketch_agg(text, SKETCH_BITS).alias("texts"),
                     F.theta_sketch_agg(title, SKETCH_BITS).alias("titles")))
    return sketches.select(
        F.theta_sketch_estimate("texts").cast("double").alias("targets"),
        F.theta_sketch_estimate(F.theta_intersection("texts", "titles")).cast("double").alias("resolved_targets"))


def approx_indegree_quantiles(edges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of the distinct in-degree over linked-to pages."""
    indeg = edges.groupBy("link_id").agg(F.count(F.lit(1)).alias("d"))
    qs = indeg.agg(F.percentile_approx("d", QUANTILES, accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "in_links")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("in_links").cast("long"))


def heavy_hitter_link_targets(mentions: DataFrame, k: int = 100) -> DataFrame:
    """The k most used link texts with their estimated mention counts.

    A frequent-items sketch holds TRACKED_ITEMS texts at most, however many there are."""
    top = mentions.agg(F.expr(f"approx_top_k(outlink, {k}, {TRACKED_ITEMS})").alias("top"))
    return top.select(F.inline("top").alias("outlink", "mentions"))


def _uniform(*parts: Column) -> Column:
    """A uniform number in [0, 1) from a hash of ``parts``: the same for the
    same inputs on every run and every retry."""
    return (F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double")) / float(1 << 53)


def _last_live_step(graph: DataFrame, steps: int, scratch: Scratch) -> DataFrame:
    """(page_id, live): the last of ``steps`` ranking steps at which a page has a rank.

    A page has a rank after a step if a page that links to it had one before.  Pages
    that lose theirs never get it back, so the search ends with the first step that
    takes none away."""
    live, gone = graph.select("page_id"), []
    before = live.count()
    for step in range(1, steps + 1):
        targets = (graph.join(narrow(live), "page_id", "left_semi").select(F.explode("links").alias("page_id")).distinct())
        still = scratch.keep(live.join(narrow(targets), "page_id", "left_semi"))
        after = still.count()
        if after == before:
            break
        gone.append(live.join(narrow(still), "page_id", "left_anti").select("page_id", F.lit(step - 1).alias("live")))
        live, before = still, after
    out = live.select("page_id", F.lit(steps).alias("live"))
    for pages in gone:
        out = out.unionByName(pages)
    return scratch.keep(out)


def random_walk_ranks(state: DataFrame, walks_per_page: int = 32, damping: float = DAMPING,
                      steps: int = ITERATIONS, seed: int = 7) -> DataFrame:
    """Monte Carlo estimate of the ranks after ``steps`` damped updates of a seeded state.

    A page's rank after the last update is made of what the pages got as their own
    share k updates earlier and passed on over k links.  So from every page start
    ``walks_per_page`` walks, whose lengths are drawn at once: each further link is
    followed with probability ``damping``.  A visit after k links counts if the
    walk's first page still had a rank k updates before the end.  It counts (1 -
    damping) / n, or the page's seed rank if it goes back to the start.  Walks that
    leave the ranked pages end there.  Pages without a rank at the end get NULL.

    Takes (page_id, links, pagerank) with one row per page; returns page_id,
    pagerank and visits.  Only the walks still under way are joined with the graph.
    Both are shuffled: a broadcast would send the graph through the driver at every link."""
    scratch = Scratch(state.sparkSession, "walks")
    graph = scratch.keep(state.select("page_id", "links", "pagerank"))
    live = _last_live_step(graph, steps, scratch)
    n = graph.count()
    length = F.floor(F.log(1 - _uniform("page_id", "k", F.lit(seed))) / math.log(damping))
    walks = scratch.keep(
        graph.select("page_id", "pagerank").join(narrow(live), "page_id")
        .select("page_id", "live", "pagerank", F.explode(F.sequence(F.lit(1), F.lit(walks_per_page))).alias("k"))
        .select(F.xxhash64("page_id", "k", F.lit(seed + 1)).alias("walk"), F.least(length, F.lit(steps)).alias("length"),
                "live", F.col("pagerank").alias("seed_rank"), F.col("page_id").alias("at")))
    visits = None
    for hop in range(steps + 1):
        if hop:
            pick = F.floor(_uniform("walk", F.lit(hop)) * F.size("links")).cast("int") + 1
            walks = scratch.keep(
                walks.where(F.col("length") >= hop).join(narrow(graph.select(F.col("page_id").alias("at"), "links")), "at")
                .where(F.size("links") > 0)
                .select("walk", "length", "live", "seed_rank", F.element_at("links", pick).alias("at")))
        share = F.col("seed_rank") if hop == steps else F.lit((1.0 - damping) / max(n, 1))
        here = (walks.where(F.col("live") >= steps - hop).groupBy(F.col("at").alias("page_id"))
                .agg(F.sum(share).alias("mass"), F.count(F.lit(1)).alias("visits")))
        visits = here if visits is None else visits.unionByName(here)
    sums = visits.groupBy("page_id").agg(F.sum("mass").alias("mass"), F.sum("visits").alias("visits"))
    ranked = F.col("live") == steps
    return (live.join(narrow(sums), "page_id", "left")
            .select("page_id", F.when(ranked, F.coalesce("mass", F.lit(0.0)) / walks_per_page).alias("pagerank"),
                    F.when(ranked, F.coalesce("visits", F.lit(0))).otherwise(0).cast("long").alias("visits")))
