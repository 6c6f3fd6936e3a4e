"""Jobs over the page dump: reading, field extraction, article and link
cleaning, and dump-level reports.  Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import patterns as P
from linkrank.functions import text as T
from linkrank.operators import extract as X
from linkrank.operators.rank import write_complete
from linkrank.plans.common import dump, log, page_fields, page_info, page_lines
from linkrank.session import new_run_dir
from linkrank.sources.state_text import read_lines
from linkrank.sources.tables import read_table
from linkrank.sources.xml_export import read_xml_export


def read_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines cut before their first tab; empty ones dropped."""
    return page_lines(spark, tables_dir)


def extract_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, ns, title and text of every dump line."""
    return page_fields(spark, tables_dir)


def filter_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-namespace pages with clean titles."""
    return X.filter_articles(page_fields(spark, tables_dir))


def strip_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with redirect markers erased from their text."""
    return X.strip_redirects(filter_articles(spark, tables_dir))


def extract_raw_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link body of every article, in order."""
    return X.extract_raw_links(strip_redirects(spark, tables_dir))


def sanitize_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean links of every article."""
    return X.sanitize_links(extract_raw_links(spark, tables_dir))


def normalize_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean links with piped and section links cut to their target."""
    return X.normalize_link_targets(extract_raw_links(spark, tables_dir))


def extract_page_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records with clean links and their count."""
    return page_info(spark, tables_dir)


def filter_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records with at least one clean link."""
    return X.filter_linked_pages(page_info(spark, tables_dir))


def link_form_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: raw, kept, piped, anchored, prefixed and empty links."""
    return X.link_form_counts(extract_raw_links(spark, tables_dir))


def quarantine_rejected_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump lines that give no linked page, with their reason.

    Writes them to a quarantine table in the run folder, logs the row count per
    reason, and returns the stored table."""
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    rejected = X.quarantine_rejected_pages(dump(spark, tables_dir))
    path = f"{out_dir}/quarantine"
    write_complete(rejected, path)
    stored = spark.read.schema("html string, reason string").parquet(path)
    for row in stored.groupBy("reason").count().collect():
        log.info("quarantined %s lines: %s", row["count"], row["reason"])
    return stored


def namespace_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pages and articles per namespace, with the namespace name.

    The counts are one row per namespace; the name lookup is left to
    adaptive execution, which broadcasts the namespace list when its
    measured size is small."""
    f = page_fields(spark, tables_dir)
    counts = f.groupBy("ns").agg(F.count(F.lit(1)).alias("pages"),
                                 F.count(F.when(X.article_condition(), 1)).alias("articles"))
    names = read_table(spark, tables_dir, "wiki_namespaces").select("ns", "name")
    return (counts.join(names, "ns", "left")
            .select("ns", "name", "pages", "articles"))


def duplicate_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty dump lines that occur more than once, with their count.

    Lines are counted by digest; only those that repeat are fetched."""
    raw = (dump(spark, tables_dir).where(F.col("html").isNotNull() & (F.col("html") != ""))
           .select("html", F.sha2("html", 256).alias("digest")))
    repeated = raw.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return (raw.join(repeated, "digest").groupBy("digest")
            .agg(F.any_value("html").alias("html"), F.any_value("copies").alias("copies")).drop("digest"))


def redirect_pages(articles: DataFrame) -> DataFrame:
    """(page_id, title, target) of redirect articles (text after field
    extraction, before redirect stripping)."""
    body = F.regexp_extract(F.col("text"), P.REDIRECT_PAGE, 1)
    is_redirect = F.col("text").rlike(P.REDIRECT_PAGE)
    target = T.trim_low(F.substring_index(F.substring_index(body, "|", 1), "#", 1))
    return (articles.where(is_redirect)
            .select("page_id", "title", target.alias("target")).distinct())


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect pages of the dump and the title each points to."""
    return redirect_pages(filter_articles(spark, tables_dir))


def import_xml_export(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn a standard XML export into a dump folder with one page per line.

    ``out_dir``/pages is the folder that the job ranking a text dump reads.  Returns
    each line with the fields that the page reader finds in it."""
    folder = f"{out_dir or new_run_dir(spark, 'xml-import')}/pages"
    read_xml_export(spark, export_dir).write.text(folder)
    lines = read_lines(spark, folder).withColumnRenamed("line", "html")
    return lines.select("html", *X.page_fields(F.col("html")))
