"""Tab-separated text forms of the ranking state, the title dictionary and
the report.

State line:      page_id TAB {(id),(id),...} TAB pagerank
Dictionary line: page_id TAB title
Report line:     title TAB pagerank

Ranks are written as 32-bit floats in Java notation (``0.0125``,
``4.9783455E-7``) and read back as 32-bit floats widened to double.  The
parsers take a DataFrame with a ``line`` column, so the same code reads a
text folder (:func:`read_lines`) or a table of lines; invalid lines are set
aside unchanged by the ``*_rejects`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions import patterns as P
from linkrank.operators.rank import write_complete

STATE_SCHEMA = "page_id bigint, links array<bigint>, pagerank double"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder or file as a one-column ``line`` table (explicit schema)."""
    return spark.read.schema("value string").text(path).select(F.col("value").alias("line"))


def _id64(field: Column) -> Column:
    return F.when(field.rlike(P.INTEGER), field.try_cast("long"))


def _state_fields(line: Column):
    parts = F.split(line, "\t", -1)
    f0, f1, f2 = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    page_id = _id64(f0)
    items = F.transform(F.regexp_extract_all(f1, F.lit(r"\(([+-]?[0-9]+)\)"), 1),
                        lambda x: x.try_cast("long"))
    links_ok = (f1 == "") | (f1 == "{}") | (f1.rlike(P.LINK_BAG) & F.forall(items, lambda x: x.isNotNull()))
    links = F.when(f1 == "", F.lit(None)).when(f1 == "{}", F.array().cast("array<bigint>")).otherwise(items)
    rank_ok = (f2 == "") | f2.rlike(P.DECIMAL)
    rank = F.when(f2 == "", F.lit(None)).otherwise(f2.try_cast("float").cast("double"))
    valid = (F.size(parts) == 3) & page_id.isNotNull() & links_ok & rank_ok
    return valid, page_id, links, rank


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """Typed state rows (page_id, links, pagerank) from valid lines."""
    valid, page_id, links, rank = _state_fields(F.col("line"))
    return (lines.where(valid)
            .select(page_id.alias("page_id"), links.cast("array<bigint>").alias("links"),
                    rank.alias("pagerank")))


def rank_state_rejects(lines: DataFrame) -> DataFrame:
    """The lines parse_rank_state drops, unchanged."""
    valid, *_ = _state_fields(F.col("line"))
    return lines.where(~F.coalesce(valid, F.lit(False))).select("line")


def _title_fields(line: Column):
    parts = F.split(line, "\t", -1)
    page_id = _id64(F.try_element_at(parts, F.lit(1)))
    title = F.try_element_at(parts, F.lit(2))
    valid = (F.size(parts) == 2) & page_id.isNotNull()
    return valid, page_id, F.when(title != "", title)


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """(page_id, title) from valid dictionary lines; an empty title is NULL."""
    valid, page_id, title = _title_fields(F.col("line"))
    return lines.where(valid).select(page_id.alias("page_id"), title.alias("title"))


def title_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines parse_title_lines drops, unchanged."""
    valid, *_ = _title_fields(F.col("line"))
    return lines.where(~F.coalesce(valid, F.lit(False))).select("line")


def rank_text(rank: Column) -> Column:
    """A rank as a 32-bit float in Java notation; '' for NULL."""
    return F.coalesce(rank.cast("float").cast("string"), F.lit(""))


def links_text(links: Column) -> Column:
    """'{(a),(b)}' in list order; '{}' when empty; '' for NULL."""
    body = F.array_join(F.transform(links, lambda x: F.concat(F.lit("("), x.cast("string"), F.lit(")"))), ",")
    return F.coalesce(F.concat(F.lit("{"), body, F.lit("}")), F.lit(""))


def format_rank_state(state: DataFrame) -> DataFrame:
    """One ``line`` per state row."""
    return state.select(F.concat_ws("\t", F.col("page_id").cast("string"), links_text(F.col("links")),
                                    rank_text(F.col("pagerank"))).alias("line"))


def format_title_lines(titles: DataFrame) -> DataFrame:
    """One ``page_id TAB title`` line per dictionary row."""
    return titles.select(F.concat_ws("\t", F.col("page_id").cast("string"),
                                     F.coalesce("title", F.lit(""))).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Store a ``line`` table as a text folder; fails if it exists."""
    lines.select("line").write.mode("errorifexists").text(path)


def write_rank_state(state: DataFrame, path: str) -> None:
    """Store a state as tab-separated text that parse_rank_state reads back."""
    write_lines(format_rank_state(state), path)


def report_lines(report: DataFrame) -> DataFrame:
    """(line_no, line) of a titled report in position order, ties by title.

    The report holds at most a few times k rows, so numbering it in one
    window is cheap."""
    line = F.concat_ws("\t", F.coalesce("title", F.lit("")),
                       F.coalesce(F.col("pagerank").cast("string"), F.lit("")))
    w = Window.orderBy("position", "title")
    return report.select(F.row_number().over(w).cast("long").alias("line_no"), line.alias("line"))


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Store the report as exactly one text file in rank order; returns its
    numbered lines.  The folder appears once the file is complete; fails if it exists."""
    numbered = report_lines(report)
    write_complete(numbered.repartition(1).sortWithinPartitions("line_no").select("line"), path, "text")
    return numbered


def parse_report(lines: DataFrame) -> DataFrame:
    """(title, pagerank) back from report lines."""
    parts = F.split(F.col("line"), "\t", -1)
    rank = F.try_element_at(parts, F.lit(2))
    return lines.select(F.try_element_at(parts, F.lit(1)).alias("title"),
                        F.when(rank != "", rank.try_cast("double")).alias("pagerank"))
