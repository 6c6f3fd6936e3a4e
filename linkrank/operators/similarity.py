"""Pages alike by who links to them.

Two pages share a backlink when one page links to both, so the pages that one page
links to are paired with each other.  The work grows with the links on a page, which
its length bounds, and not with a page's backlinks, of which hubs have millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.iterative import Scratch

LINKS_PER_PART = 1_000  # links of a page that one join key pairs with as many others


def shared_backlinks(edges: DataFrame) -> DataFrame:
    """(p, q, shared): how many pages link to both p and q, for all p < q where one does.

    Takes distinct edges (page_id, link_id).  The links of a page are cut into parts of
    about LINKS_PER_PART, and every two parts meet in a join key of their own."""
    parts = edges.groupBy("page_id").agg(F.ceil(F.count(F.lit(1)) / LINKS_PER_PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("link_id"), F.col("parts")).cast("int")
    dealt = (edges.join(parts, "page_id").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    left = dealt.select("page_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("link_id").alias("p"))
    right = dealt.select("page_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("link_id").alias("q"))
    return left.join(right, ["page_id", "i", "j"]).where("p < q").groupBy("p", "q").agg(F.count(F.lit(1)).alias("shared"))


def related_pages(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages most similar to each page by the Jaccard similarity of their
    backlinks: page_id, related_id, shared, score and position.

    Takes distinct edges (page_id, link_id).  Ties go to the larger ``shared``, then to
    the smaller related_id.  A page that shares no backlink has no row."""
    edges = Scratch(edges.sparkSession, "related-pages").keep(edges.select("page_id", "link_id"))
    backlinks = edges.groupBy("link_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (shared_backlinks(edges).join(backlinks.select(F.col("link_id").alias("p"), F.col("n").alias("np")), "p")
             .join(backlinks.select(F.col("link_id").alias("q"), F.col("n").alias("nq")), "q")
             .withColumn("score", F.col("shared") / (F.col("np") + F.col("nq") - F.col("shared"))))
    sides = F.array(F.struct(F.col("p").alias("page_id"), F.col("q").alias("related_id")),
                    F.struct(F.col("q").alias("page_id"), F.col("p").alias("related_id")))
    both = pairs.select("shared", "score", F.explode(sides).alias("side")).select("side.*", "shared", "score")
    # Spark keeps each task's k best rows of a page before it brings them together
    best = Window.partitionBy("page_id").orderBy(F.col("score").desc(), F.col("shared").desc(), F.col("related_id"))
    return (both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
            .select("page_id", "related_id", "shared", "score", "position"))
