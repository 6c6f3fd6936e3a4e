"""Graph construction: title dictionary, link resolution, edges, adjacency,
core vertices and seed ranks.

Scale notes:

* The dictionary is joined without a forced broadcast: it grows with the
  number of pages, so the planner (and adaptive execution, from the measured
  shuffle size) decides.  Mentions are deduplicated per (page, link text)
  before the join when only distinct edges are needed, which shrinks the
  skewed side: a hub title is mentioned by very many rows.
* Hot link targets are handled by adaptive skew-join splitting on the
  sort-merge join; the aggregations below all combine map-side first.
* Backlink lists of hub pages are huge, so in_adjacency is only built for
  export and never used on the ranking path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def title_dictionary(linked: DataFrame) -> DataFrame:
    """(page_id, title) of every linked page, not deduplicated."""
    return linked.select("page_id", "title")


def linked_page_count(linked: DataFrame) -> DataFrame:
    """One row: n0, the number of linked pages (repeats counted)."""
    return linked.agg(F.count(F.lit(1)).alias("n0"))


def explode_outlinks(linked: DataFrame) -> DataFrame:
    """One (page_id, outlink) row per non-empty link mention."""
    return (linked.select("page_id", F.explode("outlinks").alias("outlink"))
            .where(F.col("outlink") != ""))


def resolve_links(mentions: DataFrame, titles: DataFrame) -> DataFrame:
    """Exact title match of link text to the dictionary: one row per matching
    (mention, dictionary row) pair, so repeats multiply."""
    t = titles.select(F.col("page_id").alias("link_id"), F.col("title").alias("outlink"))
    return mentions.join(t, "outlink", "inner").select("page_id", "link_id")


def distinct_edges(pairs: DataFrame) -> DataFrame:
    """Distinct (page_id, link_id) pairs; self-loops stay."""
    return pairs.distinct()


def edges_from_linked(linked: DataFrame) -> DataFrame:
    """Distinct edges straight from linked pages.

    Same result as distinct_edges(resolve_links(...)), with both join inputs
    deduplicated first so repeated mentions and repeated dictionary rows are
    not multiplied through the join."""
    mentions = explode_outlinks(linked).distinct()
    titles = title_dictionary(linked).distinct()
    return resolve_links(mentions, titles).distinct()


def out_adjacency(edges: DataFrame) -> DataFrame:
    """(page_id, links): sorted distinct targets of every source."""
    return edges.groupBy("page_id").agg(F.sort_array(F.collect_list("link_id")).alias("links"))


def in_adjacency(edges: DataFrame) -> DataFrame:
    """(page_id, links): sorted distinct sources of every target."""
    return (edges.groupBy(F.col("link_id").alias("page_id"))
            .agg(F.sort_array(F.collect_list("page_id")).alias("links")))


def core_vertices(out_adj: DataFrame, edges: DataFrame) -> DataFrame:
    """out_adjacency rows whose page is also an edge target (pruned once;
    link lists keep pruned targets)."""
    targets = edges.select(F.col("link_id").alias("page_id")).distinct()
    return out_adj.join(targets, "page_id", "left_semi")


def seed_ranks(core: DataFrame, n0: DataFrame) -> DataFrame:
    """Every vertex with pagerank 1 / n0; n0 is a one-row count computed once
    as a scalar subquery."""
    n = n0.select(F.col("n0").cast("double")).scalar()
    return core.select("page_id", "links", F.try_divide(F.lit(1.0), n).alias("pagerank"))


def build_graph(linked: DataFrame) -> DataFrame:
    """Seeded state (page_id, links, pagerank) from linked pages."""
    edges = edges_from_linked(linked)
    core = core_vertices(out_adjacency(edges), edges)
    return seed_ranks(core, linked_page_count(linked))


def degrees(edges: DataFrame) -> DataFrame:
    """Every vertex (either end of an edge) with its in- and out-degree."""
    out_deg = edges.groupBy("page_id").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = (edges.groupBy(F.col("link_id").alias("page_id"))
              .agg(F.count(F.lit(1)).alias("in_degree")))
    return (out_deg.join(in_deg, "page_id", "full_outer")
            .select("page_id",
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def undirected_neighbours(edges: DataFrame) -> DataFrame:
    """(src, dst) both ways, self-loops dropped, each neighbour pair once."""
    e = edges.where(F.col("page_id") != F.col("link_id"))
    fwd = e.select(F.col("page_id").alias("src"), F.col("link_id").alias("dst"))
    back = e.select(F.col("link_id").alias("src"), F.col("page_id").alias("dst"))
    return fwd.unionByName(back).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct page ids at either end of an edge."""
    return (edges.select("page_id")
            .unionByName(edges.select(F.col("link_id").alias("page_id")))
            .distinct())
