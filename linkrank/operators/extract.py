"""Page extraction: from raw dump lines to article records with clean links.

The stages follow one another and each is a projection or filter over the
previous one, so Catalyst fuses them into one whole-stage-codegen pipeline on
the scan; nothing here shuffles.

    read_page_lines -> extract_page_fields -> filter_articles -> strip_redirects
    -> extract_raw_links -> sanitize_links (or normalize_link_targets)
    -> extract_page_info -> filter_linked_pages
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text as T

FIELD_TAGS = ("title", "ns", "id", "text")


def read_page_lines(raw: DataFrame) -> DataFrame:
    """Keep the part of each dump line before its first tab; drop NULL, empty
    and tab-led lines.  Column ``html``."""
    cut = F.substring_index(F.col("html"), "\t", 1)
    return raw.select(cut.alias("html")).where(F.col("html").isNotNull() & (F.col("html") != ""))


def page_fields(html):
    """Column expressions (page_id, ns, title, text) for one dump line."""
    raw_ns = T.element_text(html, "ns")
    raw_id = T.element_text(html, "id")
    title = T.trim_low(T.fold_spaces(T.decode_entities(T.element_text(html, "title"))))
    text = T.fold_spaces(T.decode_entities(T.element_text(html, "text")))
    return (T.parse_int32(raw_id).cast("long").alias("page_id"),
            T.parse_int32(raw_ns).alias("ns"),
            title.alias("title"),
            text.alias("text"))


def extract_page_fields(lines: DataFrame) -> DataFrame:
    """Lenient field extraction: first element of each name, entities decoded
    once, whitespace folded, title trimmed, bad numbers -1."""
    return lines.select(*page_fields(F.col("html")))


def article_condition():
    return (F.col("ns") == 0) & T.is_clean_title(F.col("title"))


def filter_articles(fields: DataFrame) -> DataFrame:
    """Main-namespace pages whose title has only letters, digits and spaces."""
    return fields.where(article_condition())


def strip_redirects(articles: DataFrame) -> DataFrame:
    """Erase every '#REDIRECT [[...]]' marker from the text."""
    return articles.withColumn("text", T.strip_redirect_markers(F.col("text")))


def extract_raw_links(articles: DataFrame) -> DataFrame:
    """Every '[[...]]' body of each article, in order, untrimmed."""
    return articles.select("page_id", "title", T.link_bodies(F.col("text")).alias("raw_links"))


def sanitize_links(raw: DataFrame) -> DataFrame:
    """Trimmed link bodies made only of letters, digits and spaces."""
    return raw.select("page_id", "title", T.clean_links(F.col("raw_links")).alias("outlinks"))


def normalize_link_targets(raw: DataFrame) -> DataFrame:
    """Like sanitize_links, but piped and section links are first cut to their
    target title, and same-page '#' links dropped."""
    return raw.select("page_id", "title", T.normalized_links(F.col("raw_links")).alias("outlinks"))


def extract_page_info(lines: DataFrame, normalize: bool = False) -> DataFrame:
    """Article records: page_id, title, clean outlinks and their count."""
    links = sanitize_links if not normalize else normalize_link_targets
    info = links(extract_raw_links(strip_redirects(filter_articles(extract_page_fields(lines)))))
    return info.withColumn("outlinks_count", F.size("outlinks"))


def filter_linked_pages(info: DataFrame) -> DataFrame:
    """Article records with a title and at least one clean link."""
    return info.where(F.col("title").isNotNull() & (F.col("outlinks_count") != 0))


def linked_pages(lines: DataFrame, normalize: bool = False) -> DataFrame:
    """The linked pages of a dump (extract_page_info then filter_linked_pages)."""
    return filter_linked_pages(extract_page_info(lines, normalize))


def quarantine_rejected_pages(raw: DataFrame) -> DataFrame:
    """Every dump line that yields no linked page, with the first reason that
    applies: empty, bad_namespace, not_article, bad_title or no_links.

    One pass over the dump: the reason is a CASE over the parsed fields, and
    the rows with a NULL reason are the linked pages."""
    cut = F.substring_index(F.col("html"), "\t", 1)
    page_id, ns, title, text = page_fields(cut)
    links = T.clean_links(T.link_bodies(T.strip_redirect_markers(text)))
    ns_col = ns
    reason = (F.when(cut.isNull() | (cut == ""), F.lit("empty"))
              .when(ns_col == -1, F.lit("bad_namespace"))
              .when(ns_col != 0, F.lit("not_article"))
              .when(~T.is_clean_title(title), F.lit("bad_title"))
              .when(F.size(links) == 0, F.lit("no_links")))
    return raw.select(F.col("html"), reason.alias("reason")).where(F.col("reason").isNotNull())


def link_form_counts(raw_links: DataFrame) -> DataFrame:
    """Per article row: raw links, kept clean links, piped, anchored, prefixed
    and empty link bodies."""
    r = F.col("raw_links")

    def count(pred):
        return F.size(F.filter(r, pred))

    return raw_links.select(
        "page_id",
        F.size(r).alias("raw"),
        F.size(T.clean_links(r)).alias("kept"),
        count(lambda x: x.contains("|")).alias("piped"),
        count(lambda x: x.contains("#") & ~x.contains("|")).alias("anchored"),
        count(lambda x: x.contains(":") & ~x.contains("|") & ~x.contains("#")).alias("prefixed"),
        count(lambda x: T.trim_low(x) == "").alias("empty"),
    )
