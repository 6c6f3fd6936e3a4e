"""Jobs that build the link graph from the dump and report on it.
Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.labels import link_label_targets as label_targets
from linkrank.operators.rank import path_exists, write_complete
from linkrank.plans.common import edges, linked, page_info
from linkrank.plans.extraction import extract_raw_links, filter_articles, redirect_pages
from linkrank.session import new_run_dir
from linkrank.sources.state_text import STATE_SCHEMA


def title_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id and title of every linked page."""
    return G.title_dictionary(linked(spark, tables_dir))


def linked_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n0, the number of linked pages."""
    return G.linked_page_count(linked(spark, tables_dir))


def explode_outlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link mention of every linked page."""
    return G.explode_outlinks(linked(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link mentions matched to page ids by exact title."""
    lp = linked(spark, tables_dir)
    return G.resolve_links(G.explode_outlinks(lp), G.title_dictionary(lp))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed link graph."""
    return edges(spark, tables_dir)


def out_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted link targets per source."""
    return G.out_adjacency(edges(spark, tables_dir))


def in_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted backlinks per target."""
    return G.in_adjacency(edges(spark, tables_dir))


def core_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with an outgoing and an incoming edge, with their links."""
    e = edges(spark, tables_dir)
    return G.core_vertices(G.out_adjacency(e), e)


def seed_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices with the starting rank 1/n0."""
    lp = linked(spark, tables_dir)
    e = G.edges_from_linked(lp)
    return G.seed_ranks(G.core_vertices(G.out_adjacency(e), e), G.linked_page_count(lp))


def build_link_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the seeded graph and the title dictionary.

    Writes ``state`` (page_id, links, pagerank) and ``id_title`` to the run
    folder (an existing output is an error) and returns the stored state."""
    out_dir = out_dir or new_run_dir(spark, "build_link_graph")
    write_graph(linked(spark, tables_dir), out_dir)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{out_dir}/state")


def write_graph(lp: DataFrame, out_dir: str) -> None:
    """Store the seeded state and the dictionary of linked pages ``lp``,
    each unless it is stored already.

    Linked pages feed the dictionary, the edges and the page count, so they
    are persisted for the duration of the build."""
    lp = lp.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, build in (("state", G.build_graph), ("id_title", G.title_dictionary)):
            if not path_exists(lp.sparkSession, f"{out_dir}/{name}"):
                write_complete(build(lp), f"{out_dir}/{name}")
    finally:
        lp.unpersist()


def graph_summary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every stage of graph building, in one row.

    The dump-level counts come from one aggregate pass over the dump; the
    graph-level counts from the persisted edges.  The persisted data is
    released before returning."""
    from linkrank.functions import text as T
    from linkrank.operators import extract as X
    from linkrank.plans.common import dump

    raw = dump(spark, tables_dir)
    cut = F.substring_index(F.col("html"), "\t", 1)
    page_id, ns, title, text = X.page_fields(F.col("line"))
    parsed = raw.select(cut.alias("line")).select(
        "line", ns.alias("ns"), title.alias("title"),
        T.clean_links(T.link_bodies(T.strip_redirect_markers(text))).alias("outlinks"))
    is_line = F.col("line").isNotNull() & (F.col("line") != "")
    is_article = is_line & X.article_condition()
    is_linked = is_article & (F.size("outlinks") != 0)
    dump_counts = parsed.agg(
        F.count(F.lit(1)).alias("dump_rows"),
        F.count(F.when(is_line, 1)).alias("page_lines"),
        F.count(F.when(is_article, 1)).alias("articles"),
        F.count(F.when(is_linked, 1)).alias("linked_pages"),
        F.sum(F.when(is_linked, F.size(F.filter("outlinks", lambda x: x != ""))).otherwise(0))
        .alias("mentions")).first()
    lp = linked(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pairs = G.resolve_links(G.explode_outlinks(lp), G.title_dictionary(lp))
        resolved = pairs.count()
        e = G.edges_from_linked(lp).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            g = e.agg(F.count(F.lit(1)).alias("edges"),
                      F.count(F.when(F.col("page_id") == F.col("link_id"), 1)).alias("self_loops"),
                      F.countDistinct("page_id").alias("out_rows"),
                      F.countDistinct("link_id").alias("in_rows")).first()
            vertices = G.core_vertices(e.select("page_id").distinct(), e).count()
        finally:
            e.unpersist()
    finally:
        lp.unpersist()
    values = [dump_counts["dump_rows"], dump_counts["page_lines"], dump_counts["articles"],
              dump_counts["linked_pages"], dump_counts["mentions"] or 0, resolved,
              g["edges"], g["self_loops"], g["out_rows"], g["in_rows"], vertices]
    schema = ("dump_rows bigint, page_lines bigint, articles bigint, linked_pages bigint, "
              "mentions bigint, resolved_pairs bigint, edges bigint, self_loops bigint, "
              "out_rows bigint, in_rows bigint, vertices bigint")
    return spark.createDataFrame([tuple(int(v) for v in values)], schema)


def export_lookup_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write id_title, title_id, out_adjacency and in_adjacency; return
    (name, rows) per written table."""
    out_dir = out_dir or new_run_dir(spark, "export_lookup_tables")
    lp = linked(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    e = G.edges_from_linked(lp).persist(StorageLevel.MEMORY_AND_DISK)
    tables = {
        "id_title": G.title_dictionary(lp),
        "title_id": G.title_dictionary(lp).select("title", "page_id"),
        "out_adjacency": G.out_adjacency(e),
        "in_adjacency": G.in_adjacency(e),
    }
    try:
        for name, df in tables.items():
            write_complete(df, f"{out_dir}/{name}")
    finally:
        e.unpersist()
        lp.unpersist()
    parts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("name"), "rows") for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by two or more page ids, with the ids."""
    pairs = G.title_dictionary(linked(spark, tables_dir)).distinct()
    multi = pairs.groupBy("title").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (pairs.join(multi, "title", "left_semi").groupBy("title")
            .agg(F.sort_array(F.collect_list("page_id")).alias("ids"))
            .select("title", "ids", F.size("ids").alias("n")))


def unresolved_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link texts matching no linked page's title, with mentions and pages."""
    lp = linked(spark, tables_dir)
    titles = G.title_dictionary(lp).select(F.col("title").alias("outlink")).distinct()
    missing = G.explode_outlinks(lp).join(titles, "outlink", "left_anti")
    return missing.groupBy("outlink").agg(F.count(F.lit(1)).alias("mentions"),
                                          F.countDistinct("page_id").alias("pages"))


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked pages that no other page links to."""
    lp = linked(spark, tables_dir)
    e = G.edges_from_linked(lp)
    linked_to = e.where(F.col("page_id") != F.col("link_id")).select(F.col("link_id").alias("page_id")).distinct()
    return G.title_dictionary(lp).distinct().join(linked_to, "page_id", "left_anti")


def dead_end_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that are the source of no edge, and whether they had links."""
    info = page_info(spark, tables_dir)
    e = G.edges_from_linked(linked(spark, tables_dir))
    pages = info.groupBy("page_id", "title").agg(F.max(F.col("outlinks_count") > 0).alias("has_links"))
    return pages.join(e.select("page_id").distinct(), "page_id", "left_anti")


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs a < b linking to each other."""
    e = edges(spark, tables_dir)
    fwd = e.where(F.col("page_id") < F.col("link_id")).select(
        F.col("page_id").alias("page_a"), F.col("link_id").alias("page_b"))
    back = e.where(F.col("page_id") > F.col("link_id")).select(
        F.col("link_id").alias("page_a"), F.col("page_id").alias("page_b"))
    return fwd.join(back, ["page_a", "page_b"], "left_semi")


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-edges with the number of resolved mentions behind each."""
    pairs = resolve_links(spark, tables_dir)
    return (pairs.where(F.col("page_id") == F.col("link_id"))
            .groupBy("page_id").agg(F.count(F.lit(1)).alias("mentions")))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex counts per in-degree and per out-degree."""
    d = G.degrees(edges(spark, tables_dir))
    both = (d.select(F.lit("in").alias("direction"), F.col("in_degree").alias("degree"))
            .unionByName(d.select(F.lit("out").alias("direction"), F.col("out_degree").alias("degree"))))
    return both.groupBy("direction", F.col("degree").cast("long").alias("degree")).agg(
        F.count(F.lit(1)).alias("pages"))


def most_linked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k pages with the most distinct incoming links, with their titles."""
    lp = linked(spark, tables_dir)
    e = G.edges_from_linked(lp)
    indeg = e.groupBy(F.col("link_id").alias("page_id")).agg(F.count(F.lit(1)).alias("in_links"))
    order = [F.col("in_links").desc(), F.col("page_id").asc()]
    top = indeg.orderBy(*order).limit(k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    titles = G.title_dictionary(lp).distinct()
    return (titles.join(F.broadcast(top), "page_id")
            .select("page_id", "title", "in_links", F.col("position").cast("int")))


def links_through_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges gained by following one redirect hop from unresolved links."""
    lp = linked(spark, tables_dir)
    titles = G.title_dictionary(lp).distinct()
    e = G.edges_from_linked(lp)
    redirects = redirect_pages(filter_articles(spark, tables_dir)).select(
        F.col("page_id").alias("via"), F.col("title").alias("outlink"), "target")
    mentions = G.explode_outlinks(lp).select("page_id", "outlink").distinct()
    unresolved = mentions.join(titles.select(F.col("title").alias("outlink")), "outlink", "left_anti")
    hop = unresolved.join(redirects, "outlink")
    resolved = hop.join(titles.select(F.col("page_id").alias("link_id"), F.col("title").alias("target")),
                        "target")
    gained = resolved.groupBy("page_id", "link_id").agg(F.min("via").alias("via"))
    return gained.join(e, ["page_id", "link_id"], "left_anti")


def link_label_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages that each visible link label stands for, and how often."""
    return label_targets(extract_raw_links(spark, tables_dir), title_dictionary(spark, tables_dir))
