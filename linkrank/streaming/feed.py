"""Structured Streaming jobs over the edit feed and the page dump.

Each job reads its table folder as a file stream (new files matching the
table name are picked up by later runs), keeps its state in Spark's state
store under the job's checkpoint folder, and lands its output in a sink of
:mod:`linkrank.streaming.sinks`.  Running a job again with the same run
folder resumes from the checkpoint: offsets already committed are not read
again and state survives, so a redelivered revision is still recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators.revisions import edits_per_page_hourly as edits_per_hour
from linkrank.operators.revisions import (LATEST_ORDER, NARROW_COLUMNS, REVISION_COLUMNS, first_delivery,
                                          unpack_first_delivery)
from linkrank.sources.tables import read_table_stream
from linkrank.streaming.sinks import BatchTable, UpsertTable, run_available


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "page_revisions")


def dedupe_revision_deliveries(spark: SparkSession, tables_dir: str, run_dir: str,
                               columns: list[str] = REVISION_COLUMNS) -> DataFrame:
    """One row per rev_id with its first delivery and the number of
    deliveries.

    An update-mode aggregation on rev_id keeps, per revision, the earliest
    delivery (see :func:`first_delivery`) and a count in the state store, so
    a redelivery after a restart updates the count and never adds a row.
    Changed revisions of each micro-batch are upserted into a changelog
    table."""
    firsts = _feed(spark, tables_dir).groupBy("rev_id").agg(
        first_delivery(columns).alias("_r"), F.count(F.lit(1)).alias("deliveries"))
    table = UpsertTable(spark, f"{run_dir}/revisions", firsts.schema, ["rev_id"])
    run_available(firsts, f"{run_dir}/checkpoints/revisions", on_batch=table.write)
    return unpack_first_delivery(table.read(), columns)


def ingest_revision_stream(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Current-pages table: per page the revision with the greatest
    (rev_ts, rev_id), whenever it arrived, and its count of distinct rev_id.

    Two update-mode queries merge into tables keyed by page_id.  The latest
    revision is a ``max`` over a struct led by (rev_ts, rev_id), so a late
    older revision never replaces a newer one and a redelivery changes
    nothing; the other columns complete the order, so disagreeing copies
    still give one answer.  Edits count the (page_id, rev_id) pairs kept by
    a streaming dedupe, whose state is those keys only."""
    cols = ["rev_id", "ns", "title", "rev_ts", "editor", "minor", "text"]
    feed = _feed(spark, tables_dir)
    latest = feed.groupBy("page_id").agg(F.max(F.struct(*LATEST_ORDER)).alias("latest"))
    latest_table = UpsertTable(spark, f"{run_dir}/current_pages", latest.schema, ["page_id"])
    run_available(latest, f"{run_dir}/checkpoints/current_pages", on_batch=latest_table.write)
    edits = (feed.dropDuplicates(["page_id", "rev_id"])
             .groupBy("page_id").agg(F.count(F.lit(1)).alias("edits")))
    edits_table = UpsertTable(spark, f"{run_dir}/page_edits", edits.schema, ["page_id"])
    run_available(edits, f"{run_dir}/checkpoints/page_edits", on_batch=edits_table.write)
    cur = latest_table.read().join(edits_table.read(), "page_id")
    return cur.select("page_id", *[F.col("latest").getField(c).alias(c) for c in cols], "edits")


def edits_per_page_hourly(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Edits, named editors and anonymous edits per page and UTC hour of
    rev_ts, late revisions counted in their own hour.

    A later delivery of a revision can replace the one that counts (an
    earlier arrival, or a disagreeing copy), which a windowed stream cannot
    retract.  So the stream maintains the first deliveries (as
    :func:`dedupe_revision_deliveries`, in this job's own run folder) and
    the hours are grouped from that settled table: one shuffle on
    (page_id, hour) with map-side partial counts."""
    return edits_per_hour(dedupe_revision_deliveries(spark, tables_dir, run_dir, NARROW_COLUMNS))


def approx_distinct_editors_per_page(spark: SparkSession, tables_dir: str, run_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Per page, a HyperLogLog estimate of its distinct named editors; the
    state per page is one fixed-size sketch."""
    est = (_feed(spark, tables_dir).groupBy("page_id")
           .agg(F.approx_count_distinct("editor", rsd).cast("double").alias("editors")))
    table = UpsertTable(spark, f"{run_dir}/editors", est.schema, ["page_id"])
    run_available(est, f"{run_dir}/checkpoints/editors", on_batch=table.write)
    return table.read()


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, "wiki_pages")


def stream_linked_pages(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Append the linked pages of each newly landed dump file, and set its
    rejected lines aside with their reason."""
    raw = _dump(spark, tables_dir)
    linked_schema = X.linked_pages(X.read_page_lines(raw)).schema
    reject_schema = X.quarantine_rejected_pages(raw).schema
    pages = BatchTable(spark, f"{run_dir}/linked_pages", linked_schema)
    rejects = BatchTable(spark, f"{run_dir}/quarantine", reject_schema)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            pages.write(X.linked_pages(X.read_page_lines(batch)), batch_id)
            rejects.write(X.quarantine_rejected_pages(batch), batch_id)
        finally:
            batch.unpersist()

    run_available(raw, f"{run_dir}/checkpoints/linked_pages", on_batch=land, output_mode="append")
    return pages.read()


def stream_link_mention_counts(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Running mentions and distinct linking pages per link text over the
    dump stream, flagged when the text is a linked page's title.

    Mentions come from an update-mode count; distinct pages from a streaming
    dedupe of (link text, page) pairs followed by a count, so no key holds a
    set of pages; the title flag is taken against the linked pages landed by
    the same run."""
    linked_stream = X.linked_pages(X.read_page_lines(_dump(spark, tables_dir)))
    mentions_stream = G.explode_outlinks(linked_stream)
    mentions = mentions_stream.groupBy("outlink").agg(F.count(F.lit(1)).alias("mentions"))
    m_table = UpsertTable(spark, f"{run_dir}/mentions", mentions.schema, ["outlink"])
    run_available(mentions, f"{run_dir}/checkpoints/mentions", on_batch=m_table.write)
    pages = (mentions_stream.dropDuplicates(["outlink", "page_id"])
             .groupBy("outlink").agg(F.count(F.lit(1)).alias("pages")))
    p_table = UpsertTable(spark, f"{run_dir}/pages", pages.schema, ["outlink"])
    run_available(pages, f"{run_dir}/checkpoints/pages", on_batch=p_table.write)
    titles_stream = G.title_dictionary(linked_stream).select("title")
    run_available(titles_stream, f"{run_dir}/checkpoints/titles", file_path=f"{run_dir}/titles")
    titles = (spark.read.schema("title string").parquet(f"{run_dir}/titles")
              .select(F.col("title").alias("outlink"), F.lit(True).alias("resolved")).distinct())
    counts = m_table.read().join(p_table.read(), "outlink")
    return (counts.join(titles, "outlink", "left")
            .select("outlink", "mentions", "pages",
                    F.coalesce("resolved", F.lit(False)).alias("resolved")))
