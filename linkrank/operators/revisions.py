"""Batch operators over the edit feed (``page_revisions``).

The feed repeats deliveries, so most reports start from
:func:`distinct_revisions`, one row per rev_id keeping its first delivery.
Calendar days and hours are computed from epoch microseconds, so they are UTC
whatever the session time zone.  Per-page and per-editor sequences use the
bucketed helpers of :mod:`linkrank.operators.sequences`, because one page or
one editor may hold a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators.sequences import DAY_MICROS, HOUR_MICROS, previous_values, running_sum, time_bucket

REVISION_COLUMNS = ["rev_id", "page_id", "ns", "title", "rev_ts", "received_at", "editor", "minor",
                    "comment", "text"]
NARROW_COLUMNS = REVISION_COLUMNS[:-2]
# a page's latest revision is the greatest row by these columns
LATEST_ORDER = ["rev_ts", "rev_id", "ns", "title", "editor", "minor", "text"]
SESSION_GAP_MICROS = 30 * 60 * 1_000_000
LATE_MICROS = 3600 * 1_000_000


def utc_day(ts):
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_hour_start(ts):
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def first_delivery(columns: list[str] = REVISION_COLUMNS):
    """Aggregate picking the earliest delivery of a revision as one struct,
    ``received_at`` first.  Deliveries at the same instant are ordered by
    the remaining columns (NULLs first), so the pick never depends on the
    order rows arrive in, even when redeliveries disagree.  The wide columns
    come last in that order, so :data:`NARROW_COLUMNS` alone take the same
    values without moving any comment or text."""
    other = [c for c in columns if c not in ("rev_id", "received_at")]
    return F.min(F.struct("received_at", *other))


def unpack_first_delivery(agg: DataFrame, columns: list[str] = REVISION_COLUMNS) -> DataFrame:
    """Revision columns in feed order from a :func:`first_delivery` struct."""
    return agg.select("rev_id", *[F.col("_r").getField(c).alias(c) for c in columns[1:]],
                      "deliveries")


def distinct_revisions(feed: DataFrame, columns: list[str] = REVISION_COLUMNS) -> DataFrame:
    """One row per rev_id: the columns of its earliest delivery, received_at
    of that delivery and ``deliveries``, its number of rows.

    Grouped on rev_id only, with the other columns carried in one ``min``
    struct, so the shuffle key stays small and partial aggregation drops
    repeated deliveries map-side."""
    agg = feed.groupBy("rev_id").agg(first_delivery(columns).alias("_r"),
                                     F.count(F.lit(1)).alias("deliveries"))
    return unpack_first_delivery(agg, columns)


def late_revisions(revs: DataFrame) -> DataFrame:
    """Revisions first delivered more than an hour after they were made."""
    delay = F.unix_micros("received_at") - F.unix_micros("rev_ts")
    return (revs.where(delay > LATE_MICROS)
            .select("rev_id", "page_id", "rev_ts", "received_at",
                    F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds")))


def editor_daily_activity(revs: DataFrame) -> DataFrame:
    """Edits, distinct pages and minor edits per editor and UTC day; NULL
    editors form one group."""
    return (revs.groupBy("editor", utc_day(F.col("rev_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("page_id").alias("pages"),
                 F.count(F.when(F.col("minor"), 1)).alias("minor_edits")))


def edit_activity_rollup(revs: DataFrame) -> DataFrame:
    """Edits, distinct pages and distinct named editors by namespace, UTC day and kind
    of editor (anonymous or registered), with all subtotals and the grand total;
    columns that a subtotal spans are null.

    Edits are first counted per page and editor, so that subtotals read fewer rows."""
    kind = F.when(F.col("editor").isNull(), "anonymous").otherwise("registered")
    counted = (revs.groupBy("ns", utc_day(F.col("rev_ts")).alias("day"), kind.alias("editor_kind"), "page_id", "editor")
               .agg(F.count(F.lit(1)).alias("edits")))
    return (counted.cube("ns", "day", "editor_kind")
            .agg(F.sum("edits").alias("edits"), F.countDistinct("page_id").alias("pages"), F.countDistinct("editor").alias("editors")))


def edits_per_page_hourly(revs: DataFrame) -> DataFrame:
    """Edits, distinct named editors and anonymous edits per page and UTC hour."""
    return (revs.groupBy("page_id", utc_hour_start(F.col("rev_ts")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("editor").alias("editors"),
                 F.count(F.when(F.col("editor").isNull(), 1)).alias("anonymous")))


def top_edited_pages_per_day(revs: DataFrame, k: int = 5) -> DataFrame:
    """The k most edited pages of each UTC day (ties by page_id)."""
    per = revs.groupBy(utc_day(F.col("rev_ts")).alias("day"), "page_id").agg(
        F.count(F.lit(1)).alias("edits"))
    w = Window.partitionBy("day").orderBy(F.col("edits").desc(), F.col("page_id").asc())
    return (per.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("day", "page_id", "edits", F.col("position").cast("int")))


def page_moves(revs: DataFrame) -> DataFrame:
    """Revisions whose title differs from the page's previous revision."""
    seq = previous_values(revs.select("page_id", "rev_id", "rev_ts", "title"),
                          ["page_id"], ["rev_ts", "rev_id"], ["title"], time_bucket(F.col("rev_ts")))
    return (seq.where(F.col("prev_title").isNotNull() & (F.col("prev_title") != F.col("title")))
            .select("page_id", "rev_id", "rev_ts", F.col("prev_title").alias("old_title"),
                    F.col("title").alias("new_title")))


def edit_sessions(revs: DataFrame) -> DataFrame:
    """Sessions of each named editor: maximal runs with at most thirty
    minutes between consecutive edits."""
    r = revs.where(F.col("editor").isNotNull()).select("editor", "rev_id", "rev_ts", "page_id")
    bucket = time_bucket(F.col("rev_ts"))
    seq = previous_values(r, ["editor"], ["rev_ts", "rev_id"], ["rev_ts"], bucket)
    gap = F.unix_micros("rev_ts") - F.unix_micros("prev_rev_ts")
    seq = seq.withColumn("_new", F.when(F.col("prev_rev_ts").isNull() | (gap > SESSION_GAP_MICROS), 1)
                         .otherwise(0))
    numbered = running_sum(seq, ["editor"], ["rev_ts", "rev_id"], "_new", bucket, name="_session")
    return (numbered.groupBy("editor", "_session")
            .agg(F.min("rev_ts").alias("session_start"), F.max("rev_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("edits"), F.countDistinct("page_id").alias("pages"))
            .drop("_session"))


def revision_links(text):
    """Distinct non-empty clean links of feed wikitext (not XML-escaped)."""
    links = T.clean_links(T.link_bodies(T.strip_redirect_markers(T.fold_spaces(text))))
    return F.array_distinct(F.filter(links, lambda x: x != ""))


def link_changes_per_revision(revs: DataFrame) -> DataFrame:
    """Clean links added and removed by each article edit, compared with the
    page's previous article revision."""
    r = (revs.where((F.col("ns") == 0) & F.col("text").isNotNull())
         .select("page_id", "rev_id", "rev_ts", revision_links(F.col("text")).alias("links")))
    seq = previous_values(r, ["page_id"], ["rev_ts", "rev_id"], ["links"], time_bucket(F.col("rev_ts")))
    prev = F.coalesce(F.col("prev_links"), F.array().cast("array<string>"))
    return seq.select("rev_id", "page_id",
                      F.size(F.array_except("links", prev)).alias("added"),
                      F.size(F.array_except(prev, "links")).alias("removed"))


def latest_revisions(revs: DataFrame) -> DataFrame:
    """Per page: the revision with the greatest (rev_ts, rev_id) over all
    deliveries; where copies of it disagree, the greatest by the other columns,
    as in the current-pages table that the feed's stream maintains."""
    agg = revs.groupBy("page_id").agg(F.max(F.struct(*LATEST_ORDER)).alias("_r"))
    return agg.select("page_id", *[F.col("_r").getField(c).alias(c) for c in LATEST_ORDER])


def refreshed_page_records(dump_fields: DataFrame, latest: DataFrame) -> DataFrame:
    """Page records of the wiki as updated by the feed: a page in the feed
    takes its latest revision (kept only in namespace 0 with text; whitespace
    folded, title trimmed, no entity decoding); every other page keeps its
    dump records."""
    feed = (latest.where((F.col("ns") == 0) & F.col("text").isNotNull())
            .select(F.col("page_id").cast("long"), F.col("ns"),
                    T.trim_low(T.fold_spaces(F.col("title"))).alias("title"),
                    T.fold_spaces(F.col("text")).alias("text")))
    kept = dump_fields.join(latest.select("page_id"), "page_id", "left_anti")
    return kept.select("page_id", "ns", "title", "text").unionByName(feed)


def linked_from_records(records: DataFrame) -> DataFrame:
    """Linked pages of page records (page_id, ns, title, text)."""
    info = X.sanitize_links(X.extract_raw_links(X.strip_redirects(X.filter_articles(records))))
    return X.filter_linked_pages(info.withColumn("outlinks_count", F.size("outlinks")))


def edges_from_records(records: DataFrame) -> DataFrame:
    """Distinct edges of page records (page_id, ns, title, text)."""
    return G.edges_from_linked(linked_from_records(records))


def graph_delta(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Edges in exactly one of two graphs, marked 'removed' (old only) or
    'added' (new only)."""
    o = old_edges.select("page_id", "link_id", F.lit(True).alias("_old"))
    n = new_edges.select("page_id", "link_id", F.lit(True).alias("_new"))
    j = o.join(n, ["page_id", "link_id"], "full_outer")
    return (j.where(F.col("_old").isNull() | F.col("_new").isNull())
            .select("page_id", "link_id",
                    F.when(F.col("_new").isNull(), F.lit("removed")).otherwise(F.lit("added")).alias("change")))
