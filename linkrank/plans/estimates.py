"""Approximate and learned jobs over the wiki's link graph.  Each takes
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import approx as P
from linkrank.operators import graph as G
from linkrank.operators import learn as L
from linkrank.operators.iterative import Scratch
from linkrank.plans.common import edges, linked, seeded_state


def approx_distinct_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct link texts, and those that resolve."""
    return P.approx_distinct_link_targets(linked(spark, tables_dir))


def approx_indegree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the distinct in-degree."""
    return P.approx_indegree_quantiles(edges(spark, tables_dir))


def heavy_hitter_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most used link texts."""
    return P.heavy_hitter_link_targets(G.explode_outlinks(linked(spark, tables_dir)))


def approx_pagerank_random_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of the ranks after twenty steps, from random walks over the
    seeded wiki graph."""
    return P.random_walk_ranks(seeded_state(spark, tables_dir))


def page_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 32-dimensional vector per page from the link structure."""
    return L.page_embeddings(Scratch(spark, "embedding-edges").keep(edges(spark, tables_dir)))


def link_prediction_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of missing links between pages that are linked one way or closely
    related, from a model trained on the link graph."""
    e = Scratch(spark, "link-scores").keep(edges(spark, tables_dir))
    scores, _ = L.link_prediction(e, L.page_embeddings(e))
    return scores
