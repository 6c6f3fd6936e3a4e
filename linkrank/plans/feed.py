"""Jobs over the edit feed, batch and streaming.  Each takes
(spark, tables_dir); the streaming ones also accept ``run_dir`` to resume a
stopped run from its checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import history as H
from linkrank.operators import revisions as V
from linkrank.operators.rank import write_complete
from linkrank.plans.common import edges, linked, page_fields
from linkrank.session import new_run_dir
from linkrank.sources.tables import read_table
from linkrank.streaming import feed as S


def revisions(spark: SparkSession, tables_dir: str, columns: list[str] = V.NARROW_COLUMNS) -> DataFrame:
    """Distinct revisions of the feed, first delivery kept; without comment
    and text unless ``columns`` names them."""
    return V.distinct_revisions(read_table(spark, tables_dir, "page_revisions"), columns)


def dedupe_revision_deliveries(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One row per revision over the feed read as a stream."""
    return S.dedupe_revision_deliveries(spark, tables_dir, run_dir or new_run_dir(spark, "dedupe_revisions"))


def ingest_revision_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest revision of each page, upserted from the feed stream."""
    return S.ingest_revision_stream(spark, tables_dir, run_dir or new_run_dir(spark, "ingest_revisions"))


def edits_per_page_hourly(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly edit counts per page over the feed stream."""
    return S.edits_per_page_hourly(spark, tables_dir, run_dir or new_run_dir(spark, "hourly_edits"))


def approx_distinct_editors_per_page(spark: SparkSession, tables_dir: str,
                                     run_dir: str | None = None) -> DataFrame:
    """Estimated distinct editors per page over the feed stream."""
    return S.approx_distinct_editors_per_page(spark, tables_dir,
                                              run_dir or new_run_dir(spark, "editor_estimates"))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions first delivered more than an hour after they were made."""
    return V.late_revisions(revisions(spark, tables_dir))


def editor_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, pages and minor edits per editor and day."""
    return V.editor_daily_activity(revisions(spark, tables_dir))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editing sessions of each named editor."""
    return V.edit_sessions(revisions(spark, tables_dir))


def edit_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits by namespace, day and kind of editor, with all subtotals."""
    return V.edit_activity_rollup(revisions(spark, tables_dir))


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each page of the feed held each link."""
    return H.link_history(revisions(spark, tables_dir, V.REVISION_COLUMNS))


def links_at_edit_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links that each page held just before each edit, and where they led at that moment."""
    return H.links_at_edits(revisions(spark, tables_dir, V.REVISION_COLUMNS), linked(spark, tables_dir))


def identity_reverts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Edits that restore an earlier text of their page, over the feed read as a stream."""
    return H.identity_reverts(dedupe_revision_deliveries(spark, tables_dir, run_dir))


def top_edited_pages_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most edited pages of each day."""
    return V.top_edited_pages_per_day(revisions(spark, tables_dir))


def page_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page renames in the feed."""
    return V.page_moves(revisions(spark, tables_dir))


def link_changes_per_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean links added and removed by each article edit."""
    return V.link_changes_per_revision(revisions(spark, tables_dir, V.REVISION_COLUMNS))


def refreshed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges of the wiki as updated by the feed's latest revisions."""
    latest = V.latest_revisions(read_table(spark, tables_dir, "page_revisions"))
    return V.edges_from_records(V.refreshed_page_records(page_fields(spark, tables_dir), latest))


def refresh_link_graph_from_revisions(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Rebuild the edge table from the dump updated by the feed.  The new
    table is written whole to a fresh folder and published by one rename, so
    readers never see it half-written."""
    out_dir = out_dir or new_run_dir(spark, "refresh_link_graph")
    write_complete(refreshed_edges(spark, tables_dir), f"{out_dir}/edges")
    return spark.read.schema("page_id bigint, link_id bigint").parquet(f"{out_dir}/edges")


def graph_delta_dump_vs_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges the feed added to or removed from the dump's graph."""
    return V.graph_delta(edges(spark, tables_dir), refreshed_edges(spark, tables_dir))


def stream_linked_pages(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Linked pages appended from the dump read as a stream."""
    return S.stream_linked_pages(spark, tables_dir, run_dir or new_run_dir(spark, "stream_linked_pages"))


def stream_link_mention_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running mention counts per link text over the dump stream."""
    return S.stream_link_mention_counts(spark, tables_dir, run_dir or new_run_dir(spark, "stream_mentions"))
