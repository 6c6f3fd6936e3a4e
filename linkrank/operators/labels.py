"""What the visible labels of links stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text as T


def link_label_targets(raw_links: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per link label and page that links with it lead to: label, link_id,
    mentions (links), pages (distinct linking pages) and share of the label's mentions.

    Takes (page_id, raw_links) and the title dictionary (page_id, title).  A label is what
    follows a link's first '|', or the whole link; its target is the page whose title
    stands before the first '|' and '#'.  Links are counted per page before they meet
    the dictionary, and labels are summed by partial counts, so common labels are no
    burden for a single task."""
    link = F.col("link")
    label = F.when(link.contains("|"), F.substring(link, F.instr(link, "|") + 1, F.length(link))).otherwise(link)
    target = F.substring_index(F.substring_index(link, "|", 1), "#", 1)
    links = (raw_links.select("page_id", F.explode("raw_links").alias("link"))
             .select("page_id", T.trim_low(label).alias("label"), T.trim_low(target).alias("title"))
             .where("label != '' AND title != ''").groupBy("page_id", "label", "title").agg(F.count(F.lit(1)).alias("n")))
    known = titles.select(F.col("page_id").alias("link_id"), "title").distinct()
    counts = (links.join(known, "title").groupBy("label", "link_id", "page_id").agg(F.sum("n").alias("n"))
              .groupBy("label", "link_id").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("pages")))
    totals = counts.groupBy("label").agg(F.sum("mentions").alias("all"))
    return counts.join(totals, "label").select("label", "link_id", "mentions", "pages", (F.col("mentions") / F.col("all")).alias("share"))
