"""A word index of articles in which important pages come first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.ordering import running_in_groups, significant
from linkrank.operators.report import TIE_DIGITS

WORD = r"[\p{L}\p{Nd}]+"
INDEX_SCHEMA = "word string, page_id bigint, in_title boolean, occurrences bigint, pagerank double, position bigint"


def text_words(text: Column) -> Column:
    """The runs of letters and decimal digits of a text, in lower case and in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def ranked_index(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """One row per word and page that has it: in_title, occurrences (in the page's
    texts), pagerank and position, the page's place among all pages with the word.

    Takes articles (page_id, title, text), of which equal rows count once, and ranks
    (page_id, pagerank), one row per page.  Pages without a rank come last, and ties
    go by page_id.  A very common word's pages are put in order by many tasks."""
    found = F.concat(F.transform(text_words(F.col("title")), lambda w: F.struct(w.alias("word"), F.lit(True).alias("title"))),
                     F.transform(text_words(F.col("text")), lambda w: F.struct(w.alias("word"), F.lit(False).alias("title"))))
    pages = (articles.select("page_id", "title", "text").distinct().select("page_id", F.explode(found).alias("found"))
             .groupBy("found.word", "page_id")
             .agg(F.bool_or("found.title").alias("in_title"), F.count_if(~F.col("found.title")).alias("occurrences"))
             .join(ranks, "page_id", "left").withColumn("_one", F.lit(1)))
    order = [significant(F.col("pagerank"), TIE_DIGITS).desc_nulls_last(), F.col("page_id").asc()]
    return (running_in_groups(pages, ["word"], order, "_one", "position")
            .select("word", "page_id", "in_title", "occurrences", "pagerank", "position"))


def write_index(index: DataFrame, folder: str) -> None:
    """Store the index in order of its words.

    Each file holds a range of words, so a search for one word skips all others by
    the least and greatest word that Parquet notes for every part of a file."""
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (index.repartitionByRange(parts, "word", "position").sortWithinPartitions("word", "position")
     .write.option("parquet.block.size", 16 << 20).parquet(folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index; filter it by ``word`` to search."""
    return spark.read.schema(INDEX_SCHEMA).parquet(folder)
