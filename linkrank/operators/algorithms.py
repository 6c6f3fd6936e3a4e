"""Graph algorithms over a distinct edge table (page_id, link_id).

Every algorithm is a loop of joins and aggregations.  Steps are written so
that each reads the previous vector once: vertices' own values take part
through added self-loops, and PageRank's dangling rank is made up for by
scaling at the end.  So several steps can be planned lazily before one
lineage cut (:class:`Scratch`), and aggregations combine map-side before they
shuffle, which absorbs hub vertices.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.iterative import PART_ROWS, Scratch, SpreadTable, fixed_plans, narrow

DAMPING = 0.85
CHUNK = 5
# Steps planned between two cuts in the PageRank loops (each step reads the
# previous ranks once, so the plan grows linearly).
RANK_CHUNK = 5
# Largest relative change over a chunk at which PageRank stops; the
# remaining error is below d / (1 - d) times the last step's change.
RANK_TOL = 1e-9
# Chunks whose outcomes are combined into the next start.
RANK_HISTORY = 3
# Topics whose ranks travel side by side in one row.
TOPICS_PER_ROW = 8


def _changed(prev: DataFrame, cur: DataFrame, key: list[str], col: str) -> int:
    j = prev.alias("p").join(cur.alias("c"), key, "full_outer")
    return j.where(~F.col(f"p.{col}").eqNullSafe(F.col(f"c.{col}"))).count()


# ------------------------------------------------------------------ PageRank


def _share_edges(weighted: DataFrame) -> DataFrame:
    """(page_id, link_id, share): each source's weights scaled to sum 1."""
    total = weighted.groupBy("page_id").agg(F.sum("w").alias("_W"))
    return (weighted.join(total, "page_id")
            .select("page_id", "link_id", (F.col("w") / F.col("_W")).alias("share")))


def _best_mixture(dots: np.ndarray) -> list[float]:
    """Weights of sum 1 that make the weighted sum of some vectors shortest, from
    the vectors' dot products.  The first vector alone, if these don't tell."""
    alone = [1.0] + [0.0] * (len(dots) - 1)
    gaps = dots[1:, 1:] - dots[1:, :1] - dots[:1, 1:] + dots[0, 0]
    length = np.sqrt(np.maximum(np.diag(gaps), 0.0))
    if not np.isfinite(dots).all() or not (length > 0).all():
        return alone
    found = np.linalg.lstsq(gaps / np.outer(length, length), (dots[0, 0] - dots[1:, 0]) / length, rcond=1e-12)[0] / length
    return [float(1 - found.sum()), *map(float, found)] if np.isfinite(found).all() else alone


def _settled_ranks(scratch: Scratch, shares: DataFrame, given: DataFrame, d: float, tol: float,
                   max_steps: int) -> DataFrame:
    """Solve x = given + d * P'x, with P the shares (page_id, link_id, share).

    ``given`` has one row per vertex: page_id and one column per vector to solve
    for.  A vertex that no given rank reaches stays NULL.

    Plain steps shrink the error by no more than d each.  So after every chunk
    of steps the outcomes of the last chunks are combined such that their
    changes cancel as far as possible (Anderson, 1965), and the next chunk
    starts there.  The loop ends when a chunk of plain steps changes no rank by
    more than ``tol`` of its value, wherever it started."""
    names = given.columns[1:]
    shares = scratch.partitioned(shares, "page_id", store=False)
    nodes = scratch.partitioned(given, "page_id", store=False)

    def step(cur):
        inbound = (shares.join(narrow(cur), "page_id").groupBy("link_id")
                   .agg(*[F.sum(F.col("share") * F.col(c)).alias(f"in_{c}") for c in names]))
        return (nodes.join(narrow(inbound), nodes.page_id == inbound.link_id, "left")
                .select(nodes.page_id, *[
                    F.when(nodes[c].isNotNull() | F.col(f"in_{c}").isNotNull(),
                           F.coalesce(nodes[c], F.lit(0.0)) + F.lit(d) * F.coalesce(f"in_{c}", F.lit(0.0))).alias(c)
                    for c in names]))

    def value(c, kind, age):
        return F.coalesce(f"{c}_{kind}{age}", F.lit(0.0))

    # <column>_from<i> and <column>_to<i>: start and outcome of the chunk i chunks ago
    starts = nodes.select("page_id", *[(F.col(c) / (1 - d)).alias(f"{c}_from0") for c in names])
    chunks, last = 1, None
    for _ in range(0, max_steps, RANK_CHUNK):
        cur = starts.select("page_id", *[F.col(f"{c}_from0").alias(c) for c in names])
        for _ in range(RANK_CHUNK):
            cur = step(cur)
        past = scratch.cut(cur.select("page_id", *[F.col(c).alias(f"{c}_to0") for c in names])
                           .join(narrow(starts), "page_id"))
        moved = {(c, i): F.coalesce(F.try_divide(value(c, "to", i) - value(c, "from", i), F.col(f"{c}_to0")), F.lit(0.0))
                 for c in names for i in range(chunks)}
        pairs = [(i, j) for i in range(chunks) for j in range(i + 1)]
        change, *sums = past.agg(F.max(F.greatest(*[F.abs(moved[c, 0]) for c in names], F.lit(0.0))),
                                 *[F.sum(sum(moved[c, i] * moved[c, j] for c in names)) for i, j in pairs]).first()
        if change is None or change < tol:
            return past.select("page_id", *[F.col(f"{c}_to0").alias(c) for c in names])
        if last is not None and change > last:
            chunks = 1
        last = change
        dots = np.zeros((chunks, chunks))
        for (i, j), x in zip(pairs, sums):
            if i < chunks:
                dots[i, j] = dots[j, i] = x
        weights = _best_mixture(dots)
        kept = min(chunks, RANK_HISTORY - 1)
        mixed = {c: sum(w * value(c, "to", i) for i, w in enumerate(weights)) for c in names}
        starts = past.select(
            "page_id", *[F.when(F.col(f"{c}_to0").isNull() | (mixed[c] > 0), F.when(F.col(f"{c}_to0").isNotNull(), mixed[c]))
                         .otherwise(F.col(f"{c}_to0")).alias(f"{c}_from0") for c in names],
            *[F.col(f"{c}_{kind}{i}").alias(f"{c}_{kind}{i + 1}") for c in names for kind in ("from", "to") for i in range(kept)])
        chunks = kept + 1
    raise RuntimeError(f"ranks did not settle in {max_steps} steps")


def stationary_pagerank(weighted: DataFrame, d: float = DAMPING, tol: float = RANK_TOL,
                        max_steps: int = 2000) -> DataFrame:
    """PageRank with dangling rank spread evenly, for edges
    (page_id, link_id, w) with positive weights; vertices are all edge ends.

    Dangling rank is spread like the teleport term, so it only scales the
    solution.  The steps therefore leave it out, and the settled ranks are
    divided by their sum: x = (1-d)/N + d * P'x, then x / sum(x)."""
    scratch = Scratch(weighted.sparkSession, "pagerank")
    shares = scratch.keep(_share_edges(scratch.keep(weighted)))
    vertices = scratch.keep(G.vertices_of(shares))
    n = vertices.count()
    if n == 0:
        return vertices.select("page_id", F.lit(None).cast("double").alias("pagerank"))
    given = vertices.select("page_id", F.lit((1 - d) / n).alias("pagerank"))
    with fixed_plans(scratch.spark):
        ranks = _settled_ranks(scratch, shares, given, d, tol, max_steps)
    scratch.release()
    total = ranks.agg(F.sum("pagerank")).first()[0]
    return ranks.select("page_id", (F.col("pagerank") / total).alias("pagerank"))


def textbook_pagerank(edges: DataFrame, d: float = DAMPING) -> DataFrame:
    """Standard PageRank of the distinct link graph."""
    return stationary_pagerank(edges.select("page_id", "link_id", F.lit(1.0).alias("w")), d)


def weighted_pagerank(pairs: DataFrame, d: float = DAMPING) -> DataFrame:
    """PageRank where u passes rank to v in proportion to the number of
    resolved link rows from u to v."""
    w = pairs.groupBy("page_id", "link_id").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return stationary_pagerank(w, d)


def personalized_pagerank(edges: DataFrame, seeds: DataFrame, d: float = DAMPING,
                          tol: float = RANK_TOL, max_steps: int = 2000) -> DataFrame:
    """Topic-sensitive PageRank: per topic, teleport and dangling rank go to
    the topic's seed pages in proportion to their weights.

    ``seeds`` is (topic, page_id, weight); seeds that are not vertices are
    ignored.  Only pages reachable from a topic's seeds get a row.  As in
    :func:`stationary_pagerank`, dangling rank only scales a topic's scores.
    A row holds the scores of TOPICS_PER_ROW topics, so these share each pass
    over the edges; more topics are solved in turn."""
    scratch = Scratch(edges.sparkSession, "personalized")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    shares = scratch.keep(_share_edges(edges.select("page_id", "link_id", F.lit(1.0).alias("w"))))
    vertices = scratch.keep(G.vertices_of(edges))
    s = scratch.keep(seeds.join(vertices, "page_id", "left_semi").select("topic", "page_id", "weight"))
    total = (s.groupBy("topic").agg(F.sum("weight").alias("_t"))
             .withColumn("_n", F.row_number().over(Window.orderBy("topic")) - 1))
    topics = scratch.keep(total.where(F.col("topic").isNotNull()))
    teleport = scratch.keep(s.join(topics, "topic").select("_n", "page_id", (F.col("weight") / F.col("_t")).alias("s")))
    scores = topics.select("topic", F.lit(0).cast("long").alias("page_id"), F.lit(0.0).alias("score")).limit(0)
    count = topics.count()
    for first in range(0, count, TOPICS_PER_ROW):
        numbers = range(first, min(first + TOPICS_PER_ROW, count))
        own = teleport.groupBy("page_id").agg(*[F.sum(F.when(F.col("_n") == n, (1 - d) * F.col("s"))).alias(f"t{n}")
                                                for n in numbers])
        given = scratch.keep(vertices.join(own, "page_id", "left"))
        with fixed_plans(scratch.spark):
            ranks = _settled_ranks(scratch, shares, given, d, tol, max_steps)
        sums = ranks.agg(*[F.sum(f"t{n}") for n in numbers]).first()
        each = F.array(*[F.struct(F.lit(n).alias("_n"), (F.col(f"t{n}") / x).alias("score")) for n, x in zip(numbers, sums)])
        rows = (ranks.select("page_id", F.explode(each).alias("r")).select("page_id", "r.*").where(F.col("score").isNotNull())
                .join(F.broadcast(topics.where(F.col("_n").isin(*numbers))), "_n").select("topic", "page_id", "score"))
        scores = scores.unionByName(scratch.keep(rows))
        scratch.release()
    return scores


# ---------------------------------------------------------------------- HITS


def hits(edges: DataFrame, tol: float = 1e-12, max_rounds: int = 2000, part_rows: int = PART_ROWS) -> DataFrame:
    """Hub and authority scores, each scaled to Euclidean length 1.

    Several rounds are planned without scaling (only directions matter) and
    both vectors are scaled at each cut."""
    spark = edges.sparkSession
    scratch = Scratch(spark, "hits")
    stored = scratch.keep(edges.select("page_id", "link_id"))
    by_source = scratch.partitioned(stored, "page_id", store=False)
    by_target = SpreadTable(scratch, stored, "link_id", "page_id", part_rows)
    vertices = scratch.keep(G.vertices_of(stored))
    hub = vertices.select("page_id", F.lit(1.0).alias("hub"))
    prev = None
    rounds = 0
    while rounds < max_rounds:
        h = hub
        for _ in range(CHUNK):
            auth = (by_source.join(narrow(h), "page_id").groupBy(F.col("link_id").alias("page_id"))
                    .agg(F.sum("hub").alias("authority")))
            h = (by_target.join(auth.withColumnRenamed("page_id", "link_id"))
                 .groupBy("page_id").agg(F.sum("authority").alias("hub")))
        auth = scratch.keep(auth)
        h = scratch.keep(h)
        a_norm = F.sqrt(auth.agg(F.sum(F.col("authority") ** 2)).scalar())
        h_norm = F.sqrt(h.agg(F.sum(F.col("hub") ** 2)).scalar())
        both = (vertices.join(auth, "page_id", "left").join(h, "page_id", "left")
                .select("page_id",
                        F.coalesce(F.try_divide(F.col("hub"), h_norm), F.lit(0.0)).alias("hub"),
                        F.coalesce(F.try_divide(F.col("authority"), a_norm), F.lit(0.0)).alias("authority")))
        both = scratch.cut(both)
        rounds += CHUNK
        if prev is not None:
            j = prev.alias("p").join(both.alias("c"), "page_id")
            change = j.agg(F.max(F.greatest(F.abs(F.col("p.hub") - F.col("c.hub")),
                                            F.abs(F.col("p.authority") - F.col("c.authority"))))).first()[0]
            if change is None or change < tol:
                prev = both
                break
        prev = both
        hub = both.select("page_id", "hub")
    else:
        raise RuntimeError(f"hub and authority scores did not settle in {max_rounds} rounds")
    scratch.release()
    return prev


# ------------------------------------------------------- label-style loops


def _with_self_loops(nbr: DataFrame, vertices: DataFrame) -> DataFrame:
    return nbr.unionByName(vertices.select(F.col("page_id").alias("src"), F.col("page_id").alias("dst"))).distinct()


def _min_label_fixpoint(links: DataFrame, labels: DataFrame, key: list[str], scratch: Scratch,
                        step: int = 0) -> DataFrame:
    """Iterate label(dst) = min over links src->dst of label(src) + step until
    nothing changes.  ``links`` (src, dst) must contain (v, v) for every
    labelled v; ``labels`` is (*key, page_id, label) where key is extra
    grouping columns (such as a topic).  With a ``step``, all labels start at 0."""
    cur_all, distance = labels, 0
    itself = F.col("src") == F.col("dst")
    while True:
        cur = cur_all
        for _ in range(CHUNK):
            cand = links.join(narrow(cur.withColumnRenamed("page_id", "src")), "src")
            if step:  # pages found in earlier rounds have nothing new to tell
                cand = cand.where(itself | (F.col("label") == distance))
                distance += step
            cand = cand.select(*key, F.col("dst").alias("page_id"), (F.col("label") + F.when(itself, 0).otherwise(step)).alias("label"))
            cur = cand.groupBy(*key, "page_id").agg(F.min("label").alias("label"))
        cur = scratch.cut(cur)
        if _changed(cur_all, cur, [*key, "page_id"], "label") == 0:
            return cur
        cur_all = cur


def _large_star(e: DataFrame) -> DataFrame:
    """Large star over undirected edges (hi, lo), hi > lo: every vertex u
    links each larger neighbour to m(u), the smallest of u and its
    neighbours."""
    both = e.unionByName(e.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    low = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("m"))
    return (both.where(F.col("lo") > F.col("hi")).join(low, "hi")
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Small star over undirected edges (hi, lo), hi > lo: every vertex u
    links itself and each smaller neighbour to the smallest of them."""
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = e.join(low, "hi")
    moved = j.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = low.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every larger end has one edge and no smaller end is a
    larger end elsewhere: each component is its minimum linked to all
    other vertices."""
    if e.groupBy("hi").count().where(F.col("count") > 1).limit(1).count() > 0:
        return False
    centres = e.select(F.col("hi").alias("lo")).distinct()
    return e.join(centres, "lo", "left_semi").limit(1).count() == 0


def weakly_connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Each vertex with the smallest page id of its undirected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    rewrite the edge set, keeping connectivity, until it is a forest of
    stars centred on each component's smallest id; the number of rounds grows
    with the logarithm of the vertex count, not with the diameter.  Each round
    is a few aggregations and joins of the edge table with per-vertex
    minima, so a hub vertex is combined map-side and its join split by
    adaptive skew handling; the edges are stored after every round."""
    scratch = Scratch(edges.sparkSession, "wcc")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    vertices = G.vertices_of(edges)
    e = scratch.keep(edges.where(F.col("page_id") != F.col("link_id"))
                     .select(F.greatest("page_id", "link_id").alias("hi"),
                             F.least("page_id", "link_id").alias("lo")).distinct())
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = scratch.cut(_small_star(_large_star(e)))
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    centre = e.groupBy(F.col("hi").alias("page_id")).agg(F.min("lo").alias("component"))
    return (vertices.join(centre, "page_id", "left")
            .select("page_id", F.coalesce("component", "page_id").alias("component")))


def link_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per topic, the fewest links from any of its seed vertices to every
    reachable page (breadth-first, as a min-plus fixpoint)."""
    scratch = Scratch(edges.sparkSession, "distances")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    vertices = G.vertices_of(edges)
    e = edges.select(F.col("page_id").alias("src"), F.col("link_id").alias("dst"))
    loops = scratch.keep(_with_self_loops(e, vertices))
    start = scratch.keep(seeds.join(vertices, "page_id", "left_semi")
                         .select("topic", "page_id", F.lit(0).alias("label")).distinct())
    with fixed_plans(edges.sparkSession):
        links = scratch.partitioned(loops, "src", store=False)
        out = _min_label_fixpoint(links, start, ["topic"], scratch, step=1)
        scratch.release()
    return out.select("topic", "page_id", F.col("label").cast("int").alias("hops"))


# Searches that run side by side, each on its own copy of the pages.
BELOW, ABOVE, PAST_BELOW, PAST_ABOVE = range(4)


def _copy(page: str, layer: int) -> Column:
    return F.col(page) * 4 + layer


def pages_around(edges: DataFrame, seeds: DataFrame, beyond: bool = False) -> DataFrame:
    """(page_id, below, above) of every page that the seeds reach (below) or that reaches them (above).

    With ``beyond`` also past_above, reached from a page above, and past_below, which reaches
    a page below.  All are one search over copies of the graph: one copy has the links as
    they are, one has them turned around, and a page above leads on to its copy in a third."""
    ways = [("page_id", "link_id", BELOW), ("link_id", "page_id", ABOVE)]
    steps = [(page, layer, link, layer) for page, link, layer in ways]
    if beyond:
        steps += [("page_id", PAST_ABOVE, "link_id", PAST_ABOVE), ("link_id", PAST_BELOW, "page_id", PAST_BELOW),
                  ("page_id", ABOVE, "page_id", PAST_ABOVE), ("link_id", ABOVE, "link_id", PAST_ABOVE),
                  ("page_id", BELOW, "page_id", PAST_BELOW), ("link_id", BELOW, "link_id", PAST_BELOW)]
    links = edges.select(F.inline(F.array(*[
        F.struct(_copy(page, layer).alias("page_id"), _copy(link, other).alias("link_id")) for page, layer, link, other in steps])))
    start = seeds.select(F.lit("").alias("topic"), F.explode(F.array(_copy("page_id", BELOW), _copy("page_id", ABOVE))).alias("page_id"))
    layer = F.pmod("page_id", F.lit(4))
    names = {"below": BELOW, "above": ABOVE} | ({"past_below": PAST_BELOW, "past_above": PAST_ABOVE} if beyond else {})
    return (link_distances(links, start).select(F.shiftright("page_id", 2).alias("page_id"), layer.alias("layer"))
            .groupBy("page_id").agg(*[F.max(F.col("layer") == n).alias(name) for name, n in names.items()]))


def _links_on_cycles(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop links (src, dst) from pages without incoming or to pages without outgoing links.

    Repeats while a pass drops at least half, so long chains don't add passes."""
    count = links.count()
    while count:
        before = count
        links = scratch.keep(links.join(links.select(F.col("dst").alias("src")), "src", "left_semi")
                             .join(links.select(F.col("src").alias("dst")), "dst", "left_semi").select("src", "dst"))
        count = links.count()
        if 2 * count > before:
            break
    return links


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Each vertex with the smallest page id of its strongly connected
    component and the component's size.

    The component of the best linked page comes first: it is what that page reaches
    and is reached from, and in a wiki it holds most pages.  No other component has
    pages on both sides of its borders, so links across them are dropped.  Pages that
    then lack links in or out are components of their own.

    The rest is coloured: forward min-label propagation colours every vertex with the
    smallest id that reaches it; the vertices of colour c that reach c
    backwards inside colour c form c's component.  Found components leave the
    graph and the remaining vertices are coloured again."""
    spark = edges.sparkSession
    scratch = Scratch(spark, "scc")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    e = edges.where(F.col("page_id") != F.col("link_id"))
    hub = scratch.keep(G.degrees(e).orderBy((F.col("in_degree") * F.col("out_degree")).desc(), "page_id").limit(1).select("page_id"))
    around = pages_around(e, hub)
    sides = scratch.keep(G.vertices_of(edges).join(around, "page_id", "left").select(
        "page_id", F.coalesce(F.col("below").cast("int") + 2 * F.col("above").cast("int"), F.lit(0)).alias("side")))
    first = sides.where("side = 3").select("page_id")
    found = [first.crossJoin(first.agg(F.min("page_id").alias("component")))]
    remaining = sides.where("side < 3")
    live = (e.select(F.col("page_id").alias("src"), F.col("link_id").alias("dst"))
            .join(remaining.select(F.col("page_id").alias("src"), "side"), "src")
            .join(remaining.select(F.col("page_id").alias("dst"), "side"), ["dst", "side"]).select("src", "dst"))
    remaining = remaining.select("page_id")
    while True:
        live = _links_on_cycles(scratch.keep(live), scratch)
        cyclic = scratch.keep(live.select(F.explode(F.array("src", "dst")).alias("page_id")).distinct())
        found.append(remaining.join(cyclic, "page_id", "left_anti").select("page_id", F.col("page_id").alias("component")))
        remaining = cyclic
        if remaining.isEmpty():
            break
        links = scratch.partitioned(_with_self_loops(live, remaining), "src")
        colours = _min_label_fixpoint(links, remaining.select("page_id", F.col("page_id").alias("label")),
                                      [], scratch)
        colours = scratch.keep(colours)
        coloured = (links.join(colours.select(F.col("page_id").alias("src"), F.col("label").alias("cs")), "src")
                    .join(colours.select(F.col("page_id").alias("dst"), F.col("label").alias("cd")), "dst")
                    .where(F.col("cs") == F.col("cd")))
        back = scratch.keep(coloured.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        marked = colours.where(F.col("page_id") == F.col("label")).select("page_id")
        while True:
            grown = (back.join(marked.withColumnRenamed("page_id", "src"), "src")
                     .select(F.col("dst").alias("page_id")).distinct())
            grown = scratch.keep(grown)
            if grown.count() == marked.count():
                marked = grown
                break
            marked = grown
        comp = scratch.keep(marked.join(colours, "page_id").select("page_id", F.col("label").alias("component")))
        found.append(comp)
        remaining = scratch.keep(remaining.join(comp, "page_id", "left_anti"))
        live = (back.where("src != dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
                .join(remaining.withColumnRenamed("page_id", "src"), "src", "left_semi")
                .join(remaining.withColumnRenamed("page_id", "dst"), "dst", "left_semi"))
        scratch.release()
    allc = scratch.keep(reduce(DataFrame.unionByName, found))
    sizes = allc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return allc.join(sizes, "component").select("page_id", "component", "size")


def label_propagation(edges: DataFrame, rounds: int = 10, part_rows: int = PART_ROWS) -> DataFrame:
    """Synchronous label propagation: each round every vertex takes the label
    held by most of its neighbours (ties to the smallest label); a vertex
    without neighbours keeps its label."""
    scratch = Scratch(edges.sparkSession, "labels")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    vertices = G.vertices_of(edges)
    pairs = scratch.keep(G.undirected_neighbours(edges))
    nbr = SpreadTable(scratch, pairs, "src", "dst", part_rows)
    linked = scratch.keep(pairs.select(F.col("src").alias("page_id")).distinct())
    fixed = scratch.keep(vertices.join(linked, "page_id", "left_anti").select("page_id", F.col("page_id").alias("label")))
    labels = linked.select("page_id", F.col("page_id").alias("label"))
    for r in range(rounds):
        counts = (nbr.join(labels.withColumnRenamed("page_id", "src"))
                  .groupBy(F.col("dst").alias("page_id"), "label").agg(F.count(F.lit(1)).alias("n")))
        best = counts.groupBy("page_id").agg(F.max(F.struct("n", (-F.col("label")).alias("neg"))).alias("b"))
        labels = best.select("page_id", (-F.col("b.neg")).alias("label"))
        if (r + 1) % CHUNK == 0:
            labels = scratch.cut(labels)
    labels = labels.unionByName(fixed)
    scratch.release()
    return labels.select("page_id", F.col("label").alias("community"))


def k_core_numbers(edges: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Core number of every vertex, by iterating each vertex's estimate to
    the h-index of its neighbours' estimates, from the degree down."""
    scratch = Scratch(edges.sparkSession, "kcore")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    vertices = G.vertices_of(edges)
    pairs = scratch.keep(G.undirected_neighbours(edges))
    nbr = SpreadTable(scratch, pairs, "src", "dst", part_rows)
    est = pairs.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("core"))
    est = scratch.cut(est)
    while True:
        cur = est
        for _ in range(CHUNK):
            vals = (nbr.join(cur.withColumnRenamed("page_id", "src"))
                    .groupBy(F.col("dst").alias("page_id"), "core").agg(F.count(F.lit(1)).alias("n")))
            w = (Window.partitionBy("page_id").orderBy(F.col("core").desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
            cur = (vals.withColumn("_cum", F.sum("n").over(w))
                   .groupBy("page_id").agg(F.max(F.least("core", "_cum")).alias("core")))
        cur = scratch.cut(cur)
        if _changed(est, cur, ["page_id"], "core") == 0:
            est = cur
            break
        est = cur
    scratch.release()
    return (vertices.join(est, "page_id", "left")
            .select("page_id", F.coalesce("core", F.lit(0)).cast("int").alias("core")))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through every vertex and its neighbour count.

    Each undirected edge is oriented from the lower (degree, id) end to the
    higher, so a vertex's out-list holds at most about sqrt(2m) vertices and
    the wedge join stays bounded; every triangle is found exactly once and
    credited to its three vertices."""
    scratch = Scratch(edges.sparkSession, "triangles")
    edges = scratch.keep(edges.select("page_id", "link_id"))
    nbr = scratch.keep(G.undirected_neighbours(edges))
    deg = scratch.keep(nbr.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg")))
    und = nbr.where(F.col("src") < F.col("dst"))
    ends = (und.join(deg.select(F.col("v").alias("src"), F.col("deg").alias("ds")), "src")
            .join(deg.select(F.col("v").alias("dst"), F.col("deg").alias("dd")), "dst"))
    lower_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = scratch.keep(ends.select(F.when(lower_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
                                        F.when(lower_first, F.col("dst")).otherwise(F.col("src")).alias("b")))
    ab = oriented
    bc = oriented.select(F.col("a").alias("b"), F.col("b").alias("c"))
    ac = oriented.select(F.col("a"), F.col("b").alias("c"))
    tri = ab.join(bc, "b").join(ac, ["a", "c"], "left_semi")
    per = (tri.select(F.explode(F.array("a", "b", "c")).alias("page_id"))
           .groupBy("page_id").agg(F.count(F.lit(1)).alias("triangles")))
    vertices = G.vertices_of(edges)
    out = (vertices.join(per, "page_id", "left")
           .join(deg.withColumnRenamed("v", "page_id"), "page_id", "left")
           .select("page_id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"),
                   F.coalesce("deg", F.lit(0)).cast("long").alias("degree")))
    return out
