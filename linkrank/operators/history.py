"""What pages held over time, from the revisions of the edit feed.

The jobs look at the revision before each one, within buckets of an
hour (see :mod:`linkrank.operators.sequences`), so that a page with a large share of
the feed is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.operators.iterative import Scratch
from linkrank.operators.revisions import revision_links
from linkrank.operators.sequences import latest_before, previous_values, running_sum, time_bucket


def _numbered(revs: DataFrame) -> DataFrame:
    """Add ``n``, a revision's place among those of its page by (rev_ts, rev_id)."""
    return running_sum(revs.withColumn("_one", F.lit(1)), ["page_id"], ["rev_ts", "rev_id"], "_one",
                       time_bucket(F.col("rev_ts")), name="n").drop("_one")


def _feed_title() -> Column:
    return T.trim_low(T.fold_spaces(F.col("title")))


def _is_article() -> Column:
    return (F.col("ns") == 0) & F.col("text").isNotNull() & T.is_clean_title(_feed_title())


def link_history(revs: DataFrame) -> DataFrame:
    """One row per page, link and unbroken run of revisions that have the link.

    ``from_rev`` (made at ``valid_from``) is the first of ``revisions`` revisions and
    ``to_rev`` (at ``valid_to``) the page's next one after them, null if there is none.
    Revisions outside namespace 0, without text or with a title that no article can
    have hold no links.  Only a revision's changes are followed, not the links that
    it leaves as they are."""
    bucket = time_bucket(F.col("rev_ts"))
    links = F.when(_is_article(), revision_links(F.col("text"))).otherwise(F.array().cast("array<string>"))
    scratch = Scratch(revs.sparkSession, "link-history")
    numbered = scratch.keep(_numbered(revs.select("page_id", "rev_id", "rev_ts", links.alias("links"))))

    held = F.coalesce("prev_links", F.array().cast("array<string>"))

    def change(outlinks: Column, begins: bool) -> Column:
        return F.transform(outlinks, lambda x: F.struct(x.alias("outlink"), F.lit(begins).alias("begins")))

    changes = scratch.keep(
        previous_values(numbered, ["page_id"], ["n"], ["links"], bucket)
        .select("page_id", "rev_id", "rev_ts", "n", F.explode(F.concat(change(F.array_except("links", held), True),
                                                                      change(F.array_except(held, "links"), False))).alias("change"))
        .select("page_id", "rev_id", "rev_ts", "n", "change.*"))
    ended = (previous_values(changes, ["page_id", "outlink"], ["n"], ["rev_id", "rev_ts", "n"], bucket).where("NOT begins")
             .select("page_id", "outlink", F.col("prev_rev_id").alias("from_rev"), F.col("prev_rev_ts").alias("valid_from"),
                     F.col("rev_id").alias("to_rev"), F.col("rev_ts").alias("valid_to"), (F.col("n") - F.col("prev_n")).alias("revisions")))
    sizes = numbered.groupBy("page_id").agg(F.max("n").alias("size"))
    last = changes.groupBy("page_id", "outlink").agg(F.max(F.struct("n", "begins", "rev_id", "rev_ts")).alias("last"))
    lasting = (last.where("last.begins").join(sizes, "page_id")
               .select("page_id", "outlink", F.col("last.rev_id").alias("from_rev"), F.col("last.rev_ts").alias("valid_from"),
                       F.lit(None).cast("bigint").alias("to_rev"), F.lit(None).cast("timestamp").alias("valid_to"),
                       (F.col("size") - F.col("last.n") + 1).alias("revisions")))
    return ended.unionByName(lasting)


def identity_reverts(revs: DataFrame) -> DataFrame:
    """Revisions that put a page back to an earlier text: page_id, rev_id, restored_rev
    (the latest earlier revision with that text) and reverted, how many lie between.

    Revisions without text are left out.  One that repeats the text just before it
    reverts nothing."""
    texts = _numbered(revs.where("text IS NOT NULL").select("page_id", "rev_id", "rev_ts", F.sha2("text", 256).alias("digest")))
    same = previous_values(texts, ["page_id", "digest"], ["n"], ["rev_id", "n"], time_bucket(F.col("rev_ts")))
    return (same.where("prev_n < n - 1")
            .select("page_id", "rev_id", F.col("prev_rev_id").alias("restored_rev"), (F.col("n") - F.col("prev_n") - 1).alias("reverted")))


def links_at_edits(revs: DataFrame, linked: DataFrame) -> DataFrame:
    """The links that each edited page held just before the edit, and where they led then.

    Takes the distinct revisions of the feed and the linked pages of the dump, which
    count until a page's first revision.  Returns rev_id, page_id, outlink and link_ids,
    the ascending ids of the pages that had this title at that moment.  Edits are in the
    order of (rev_ts, rev_id) over all pages.

    A title's holders are followed through their changes only.  A link to a title that
    never changed hands needs no search in time."""
    scratch = Scratch(revs.sparkSession, "links-at-edits")
    bucket, order = time_bucket(F.col("rev_ts")), ["rev_ts", "rev_id"]
    linked = scratch.keep(linked.select("page_id", "title", "outlinks"))
    outlinks = F.when(_is_article(), T.clean_links(T.link_bodies(T.strip_redirect_markers(T.fold_spaces(F.col("text"))))))
    records = scratch.keep(
        revs.select("page_id", *order, _feed_title().alias("title"), outlinks.alias("outlinks"))
        .select("page_id", *order, F.when(F.size("outlinks") > 0, F.col("title")).alias("title"),
                F.array_distinct(F.filter("outlinks", lambda x: x != "")).alias("links")))
    edits = scratch.keep(previous_values(records, ["page_id"], order, ["rev_id", "title", "links"], bucket).drop("links"))
    first = edits.where("prev_rev_id IS NULL").select("page_id", *order, "title")

    dump_links = linked.select("page_id", F.explode("outlinks").alias("outlink")).where("outlink != ''").distinct()
    held = (edits.select("page_id", *order, F.explode("prev_links").alias("outlink"))
            .unionByName(first.drop("title").join(dump_links, "page_id")))

    dump_titles = linked.select("page_id", "title").distinct()
    changed = edits.where("NOT title <=> prev_title")
    ends = (changed.select("page_id", *order, F.col("prev_title").alias("outlink"))
            .unionByName(first.withColumnRenamed("title", "now").join(dump_titles, "page_id")
                         .where("NOT title <=> now").select("page_id", *order, F.col("title").alias("outlink"))))
    begins = changed.select("page_id", *order, F.col("title").alias("outlink"))
    events = scratch.keep(begins.withColumn("holds", F.lit(True)).unionByName(ends.withColumn("holds", F.lit(False)))
                          .where("outlink IS NOT NULL").withColumnRenamed("page_id", "link_id"))
    holders = (dump_titles.select(F.col("title").alias("outlink"), F.col("page_id").alias("link_id"),
                                  F.lit(True).alias("at_start"), F.lit(False).alias("changes"))
               .unionByName(events.select("outlink", "link_id", F.lit(False).alias("at_start"), F.lit(True).alias("changes")))
               .groupBy("outlink", "link_id").agg(F.max("at_start").alias("at_start"), F.max("changes").alias("changes")))

    led = scratch.keep(held.join(holders, "outlink", "left"))
    searched = latest_before(led.where("changes"), events, ["outlink", "link_id"], order, "holds", bucket)
    settled = led.where("NOT coalesce(changes, false)").withColumn("holds", F.lit(None).cast("boolean"))
    return (searched.unionByName(settled).groupBy("rev_id", "page_id", "outlink")
            .agg(F.sort_array(F.collect_set(F.when(F.coalesce("holds", "at_start"), F.col("link_id")))).alias("link_ids")))
