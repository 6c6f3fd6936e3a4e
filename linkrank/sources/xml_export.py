"""Reading a wiki's XML export, whose pages span many lines, as one line per page.

The files are read as text whose records end at ``</page>``.  Spark's text source
finds such ends across line breaks and file splits, so many tasks read a file at
once and a page longer than a split still arrives whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_START, PAGE_END = "<page>", "</page>"

# White space between two tags, other than inside an element that holds only text
BEFORE_START_TAG = r">\s+(?=<[^/])"
AFTER_END_TAG = r"(</[^<>]*>|<[^<>]*/>)\s+(?=</)"


def read_xml_export(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the export files below ``path`` on one line: column ``html``.

    Line breaks and tabs inside a text become blanks, and white space between elements
    is left out.  What stands outside of pages, such as site information, is left out
    too, and so is a last page that a file holds only in part.  Compressed files are
    read as well, each by one task."""
    value = F.col("value")
    page = F.substring_index(value, PAGE_START, -1)
    is_whole = ~F.substring_index(value, "</revision>", -1).contains("<revision>")
    tight = F.regexp_replace(F.regexp_replace(F.concat(F.lit(PAGE_START), page, F.lit(PAGE_END)), BEFORE_START_TAG, ">"),
                             AFTER_END_TAG, "$1")
    return (spark.read.option("lineSep", PAGE_END).text(path).where(value.contains(PAGE_START) & is_whole)
            .select(F.translate(tight, "\t\n\r", "   ").alias("html")))
