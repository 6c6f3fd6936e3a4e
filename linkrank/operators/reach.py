"""Which pages readers can get to, and how far apart pages are.

Both operators follow the directed link graph, given as distinct edges
(page_id, link_id).  Their rounds grow with the longest shortest path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.algorithms import CHUNK, link_distances, pages_around, strongly_connected_components
from linkrank.operators.iterative import Scratch, fixed_plans, narrow
from linkrank.operators.ordering import with_positions

START_PAGES = 4096  # pages followed at once to estimate closeness
WORDS = 16  # columns of 64 bits in a row; more take longer to plan than they save
FEW = 64  # pages led to by fewer are counted one by one


def bow_tie_regions(edges: DataFrame) -> DataFrame:
    """(page_id, region) of every vertex.

    The core is the largest strongly connected component, ties to the smallest number.
    Pages that reach it are 'in', pages reached from it are 'out', pages on a way from
    'in' to 'out' past the core are a 'tube', pages on only one half of such a way a
    'tendril', and the rest is 'other'."""
    scratch = Scratch(edges.sparkSession, "bow-tie")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    parts = scratch.keep(strongly_connected_components(edges))
    # a component's number is one of its pages, from which all the others are reached
    core = scratch.keep(parts.orderBy(F.desc("size"), "component").limit(1).select(F.col("component").alias("page_id")))
    around = pages_around(edges, core, beyond=True)
    return parts.select("page_id").join(around, "page_id", "left").select("page_id", F.expr("""
        CASE WHEN below AND above THEN 'core' WHEN above THEN 'in' WHEN below THEN 'out'
             WHEN past_above AND past_below THEN 'tube' WHEN past_above OR past_below THEN 'tendril' ELSE 'other' END""").alias("region"))


def closeness_centrality(edges: DataFrame, starts: int = START_PAGES) -> DataFrame:
    """page_id, reached_from (how many other pages lead to it) and closeness (the sum of
    1 / distance over them), both estimated.

    ``starts`` pages, picked by hash, are followed along the links all at once, with a bit
    for each at every page (Eppstein and Wang, "Fast Approximation of Centrality",
    2001).  That settles the pages that at least half of them lead to, with a standard
    error of up to 1.6%.  No other page is led to by a settled one, so the rest is a smaller
    graph of its own, where a larger share of the pages starts.  Up to 4096 pages are exact.
    So are the pages that only a few lead to: these are followed one by one."""
    scratch = Scratch(edges.sparkSession, "closeness")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    rest = scratch.keep(G.vertices_of(edges))
    links = edges.where("page_id != link_id")
    settled, pages = [], rest.count()
    share = min(1.0, starts / max(pages, 1))
    while pages:
        every = share == 1
        exact = every and pages <= starts
        found = _led_to(links, rest, pages, share, starts)
        enough = F.lit(exact) | (F.col("bits") >= starts / 2) | (F.lit(every) & (F.col("reached_from") >= FEW))
        settled.append(found.where(enough).select("page_id", "reached_from", "closeness"))
        rest = scratch.keep(found.where(~enough).select("page_id", "reached_from"))
        pages, most = rest.agg(F.count(F.lit(1)), F.max("reached_from")).first()
        rest = rest.select("page_id")
        links = scratch.keep(links.join(rest.withColumnRenamed("page_id", "link_id"), "link_id", "left_semi")
                             .select("page_id", "link_id"))
        if pages and every:
            settled.append(_led_to_by_few(links, rest))
            break
        if pages:  # four standard errors above the largest estimate, and for none found still a few
            hits = most * share
            share = min(1.0, share * 2 * starts / (hits + 4 * hits ** 0.5 + 8))
    return reduce(DataFrame.unionByName, settled or [rest.selectExpr("page_id", "0D AS reached_from", "0D AS closeness")])


def _led_to(links: DataFrame, vertices: DataFrame, pages: int, share: float, bits: int) -> DataFrame:
    """(page_id, bits, reached_from, closeness) of all vertices, from a ``share`` of them.

    Every start page sets one of ``bits`` bits, which lie in rows of WORDS columns.  If
    several share a bit, the number that lead to a page follows from how many of its bits
    are still empty."""
    scratch = Scratch(links.sparkSession, "led-to")
    picked = max(round(share * pages), 1)
    each = max(picked / bits, 1.0)  # start pages to a bit
    row = min(bits, WORDS * 64)
    words = [f"w{n}" for n in range(-(-row // 64))]
    ones = reduce(Column.__add__, [F.bit_count(word) for word in words])
    numbered = with_positions(vertices, [F.xxhash64("page_id"), F.col("page_id")], "n").where(F.col("n") <= picked)
    balls = scratch.keep(
        numbered.selectExpr("page_id", f"CAST(n % {bits} DIV {row} AS INT) AS part", f"CAST(n % {bits} % {row} AS INT) AS bit")
        .select("page_id", "part", *[F.expr(f"IF(bit DIV 64 = {n}, shiftleft(1L, bit % 64), 0L)").alias(word) for n, word in enumerate(words)],
                F.lit(1).alias("own"), F.lit(1).alias("bits"), F.lit(0.0).alias("closeness"), F.lit(0).alias("distance")))
    own = vertices.select(F.col("page_id").alias("src"), F.col("page_id").alias("dst"))
    # every row of bits has its own copy of the links, so what a step adds up is in place for the next
    loops = (links.select(F.col("page_id").alias("src"), F.col("link_id").alias("dst")).unionByName(own)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((bits - 1) // row)))))

    def led(count: str) -> Column:
        return (1 - F.pow(1 - F.col(count) / row, F.lit(1 / each))) * (row * each * pages / picked)

    itself = F.col("src") == F.col("dst")
    with fixed_plans(links.sparkSession):
        steps = scratch.partitioned(loops, "src", "part")
        total = None
        while (seen := balls.agg(F.sum("bits")).first()[0]) != total:
            total = seen
            for _ in range(CHUNK):
                before = [F.coalesce(F.max(F.when(itself, F.col(old))), F.lit(0)).alias(new)
                          for old, new in (("own", "own"), ("bits", "before"), ("closeness", "closeness"))]
                balls = (steps.join(narrow(balls.withColumnRenamed("page_id", "src")), ["src", "part"])
                         .groupBy(F.col("dst").alias("page_id"), "part")
                         .agg(*[F.bit_or(word).alias(word) for word in words], *before, (F.max("distance") + 1).alias("distance"))
                         .withColumn("bits", ones)
                         .select("page_id", "part", *words, "own", "bits",
                                 (F.col("closeness") + (led("bits") - led("before")) / F.col("distance")).alias("closeness"), "distance"))
            balls = scratch.cut(balls)
        scratch.release()
    found = balls.groupBy("page_id").agg(F.sum("bits").alias("bits"), F.sum(led("bits") - led("own")).alias("reached_from"),
                                         F.sum("closeness").alias("closeness"))
    return vertices.join(found, "page_id", "left").fillna(0)


def _led_to_by_few(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """(page_id, reached_from, closeness) of all vertices, exactly, with a row for every page that leads to one."""
    own = vertices.select("page_id", F.col("page_id").alias("link_id"))
    ways = link_distances(links.unionByName(own), vertices.select(F.col("page_id").alias("topic"), "page_id"))
    return ways.groupBy("page_id").agg((F.count(F.lit(1)) - 1).cast("double").alias("reached_from"),
                                       F.sum(F.expr("IF(hops = 0, 0D, 1D / hops)")).alias("closeness"))
