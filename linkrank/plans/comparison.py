"""Rankings of two versions of the link graph, compared by their top pages.
Each job takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators import report as T
from linkrank.operators import revisions as V
from linkrank.operators.iterative import Scratch
from linkrank.operators.rank import path_exists, write_complete
from linkrank.plans.common import linked, page_fields
from linkrank.plans.feed import revisions
from linkrank.plans.linkgraph import links_through_redirects, write_graph
from linkrank.plans.ranking import run_steps
from linkrank.session import new_run_dir
from linkrank.sources.state_text import STATE_SCHEMA

TITLES_SCHEMA = "page_id bigint, title string"


def _ranked(spark: SparkSession, run_dir: str) -> DataFrame:
    """Twenty steps from the state stored in ``run_dir``, with every page's position."""
    return T.placed_ranks(run_steps(spark.read.schema(STATE_SCHEMA).parquet(f"{run_dir}/state"), run_dir))


def ranks_through_redirects(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The top 300 pages when links may go through one redirect, beside the plain top 300.

    Shows which pages the ranking undervalues because others link to an old name."""
    run_dir = run_dir or new_run_dir(spark, "redirect_ranks")
    scratch = Scratch(spark, "redirect-edges")
    pages = linked(spark, tables_dir)
    plain = scratch.keep(G.edges_from_linked(pages))
    gained = links_through_redirects(spark, tables_dir).select("page_id", "link_id")
    ranks = []
    for name, edges in (("plain", plain), ("redirects", scratch.keep(plain.unionByName(gained)))):
        if not path_exists(spark, f"{run_dir}/{name}/state"):
            core = G.core_vertices(G.out_adjacency(edges), edges)
            write_complete(G.seed_ranks(core, G.linked_page_count(pages)), f"{run_dir}/{name}/state")
        ranks.append(_ranked(spark, f"{run_dir}/{name}"))
    tops = scratch.keep(T.compare_tops(*ranks))
    return G.title_dictionary(pages).join(F.broadcast(tops), "page_id").select(
        "page_id", "title", F.col("first_position").alias("plain_position"), F.col("second_position").alias("redirect_position"),
        F.col("first_pagerank").alias("plain_pagerank"), F.col("second_pagerank").alias("redirect_pagerank")).distinct()


def ranks_after_feed_refresh(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The pages that enter or leave the top 300 once the edit feed has updated the wiki.

    Both graphs, their dictionaries and the ranks after each step stay in ``run_dir``;
    a rerun with the same folder goes on after the last complete output."""
    run_dir = run_dir or new_run_dir(spark, "refreshed_ranks")
    latest = V.latest_revisions(revisions(spark, tables_dir, V.REVISION_COLUMNS))
    versions = {"old": linked(spark, tables_dir),
                "new": V.linked_from_records(V.refreshed_page_records(page_fields(spark, tables_dir), latest))}
    for name, pages in versions.items():
        if not all(path_exists(spark, f"{run_dir}/{name}/{table}") for table in ("state", "id_title")):
            write_graph(pages, f"{run_dir}/{name}")
    tops = T.compare_tops(*[_ranked(spark, f"{run_dir}/{name}") for name in versions])
    was, now = [F.coalesce(F.col(c) <= T.TOP_K, F.lit(False)) for c in ("first_position", "second_position")]
    moved = Scratch(spark, "moved-tops").keep(tops.where(was != now).withColumn("entered", now))
    changes = []
    for name, change, rank in (("old", "left", "first_pagerank"), ("new", "entered", "second_pagerank")):
        titles = spark.read.schema(TITLES_SCHEMA).parquet(f"{run_dir}/{name}/id_title")
        pages = moved.where(F.col("entered") == (change == "entered"))
        changes.append(titles.join(F.broadcast(pages), "page_id").select(
            "page_id", "title", F.lit(change).alias("change"), F.col("first_position").alias("old_position"),
            F.col("second_position").alias("new_position"), F.col(rank).alias("pagerank")).distinct())
    return changes[0].unionByName(changes[1])
