"""Graph-algorithm jobs over the wiki's link graph.  Each takes
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import algorithms as A
from linkrank.operators import graph as G
from linkrank.operators import reach as R
from linkrank.operators import similarity as S
from linkrank.operators.iterative import Scratch
from linkrank.plans.common import edges, linked, stored_edges
from linkrank.sources.tables import read_table


def textbook_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard PageRank of the link graph, for comparison."""
    return A.textbook_pagerank(stored_edges(spark, tables_dir))


def personalized_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic-sensitive PageRank from each topic's start pages."""
    return A.personalized_pagerank(stored_edges(spark, tables_dir), read_table(spark, tables_dir, "topic_pages"))


def weighted_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank with rank split by how often a page links to each target."""
    lp = Scratch(spark, "linked-pages").keep(linked(spark, tables_dir))
    return A.weighted_pagerank(G.resolve_links(G.explode_outlinks(lp), G.title_dictionary(lp)))


def hits_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hub and authority scores of every page."""
    return A.hits(edges(spark, tables_dir))


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected components, named by their smallest page id."""
    return A.weakly_connected_components(edges(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutually reachable page groups and their sizes."""
    return A.strongly_connected_components(stored_edges(spark, tables_dir))


def link_distance_from_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link clicks from each topic's start pages to every reachable page."""
    return A.link_distances(edges(spark, tables_dir), read_table(spark, tables_dir, "topic_pages"))


def label_propagation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities after ten rounds of label propagation."""
    return A.label_propagation(edges(spark, tables_dir))


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every page."""
    return A.k_core_numbers(edges(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles and neighbour count of every page."""
    return A.triangle_counts(edges(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages most similar to each page by who links to them."""
    return S.related_pages(edges(spark, tables_dir))


def bow_tie_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of the wiki's mutually linked core, before it, behind it and beside it."""
    return R.bow_tie_regions(stored_edges(spark, tables_dir))


def closeness_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How few clicks each page is from the pages that lead to it, estimated."""
    return R.closeness_centrality(edges(spark, tables_dir))
