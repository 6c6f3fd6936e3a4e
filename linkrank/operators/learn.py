"""Learned page vectors and link scores.

Page embeddings follow FastRP (Chen et al., 2019): each page starts from a
very sparse random vector, generated from a hash of its id so no table of
random numbers is stored, and the vectors are averaged over neighbours a few
times; the embedding is a weighted sum of the normalised iterates.  A vector
stays in one row, so a step is a join and a sum of vectors per page, which combines
the links of hub pages map-side.

Link scores tell how likely a missing link is.  Candidates are the pages that
link to a page without a link back, and the pages most related to it by who
links to both, so their number grows with the links and pages only.  A logistic regression (Spark ML) learns from a graph in
which a share of the links is hidden: which of its candidates are hidden links.
Features come from that graph alone, so no link is among its own features.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators import graph as G
from linkrank.operators.iterative import PART_ROWS, Scratch, SpreadTable
from linkrank.operators.similarity import related_pages

DIM = 32
SPARSITY = 3
ITERATION_WEIGHTS = (0.0, 1.0, 1.0, 1.0)
RELATED = 20  # pages that a page is compared with for missing links


def _random_vector(page_id: str, dim: int, seed: int) -> Column:
    """A page's sparse random vector: each entry is +-sqrt(s) with probability 1/(2s) each, else 0."""
    def entry(i):
        h = F.pmod(F.xxhash64(page_id, i, F.lit(seed)), F.lit(2 * SPARSITY))
        return F.when(h == 0, F.lit(math.sqrt(SPARSITY))).when(h == 1, F.lit(-math.sqrt(SPARSITY))).otherwise(F.lit(0.0))
    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), entry)


def _sum_of(vectors: DataFrame, dim: int) -> DataFrame:
    """(page_id, x): the sum of each page's vectors x, scaled to length 1; zeros stay."""
    sums = vectors.groupBy("page_id").agg(*[F.sum(F.col("x")[i]).alias(f"x{i}") for i in range(dim)])
    return _normalised(sums.select("page_id", F.array(*[f"x{i}" for i in range(dim)]).alias("x")))


def _normalised(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda acc, x: acc + x * x))
    return (vectors.withColumn("norm", norm)
            .select("page_id", F.when(F.col("norm") > 0, F.transform("x", lambda x: x / F.col("norm"))).otherwise(F.col("x")).alias("x")))


def page_embeddings(edges: DataFrame, dim: int = DIM, seed: int = 11, weights: tuple = ITERATION_WEIGHTS,
                    part_rows: int = PART_ROWS) -> DataFrame:
    """(page_id, embedding array<double>) for every vertex of the undirected
    link graph; isolated pages get their normalised random vector."""
    scratch = Scratch(edges.sparkSession, "embeddings")
    links = SpreadTable(scratch, scratch.keep(G.undirected_neighbours(edges)), "src", "dst", part_rows)
    start = scratch.keep(G.vertices_of(edges).select("page_id", _random_vector("page_id", dim, seed).alias("x")))
    iterates = [start]
    for _ in weights[1:]:
        # scaled to length 1 afterwards, a sum over the neighbours is as good as their average
        if len(iterates) == 1:  # a neighbour's first vector follows from its id, so it isn't looked up
            near = links.rows.select(F.col("src").alias("page_id"), _random_vector("dst", dim, seed).alias("x"))
        else:
            near = links.join(iterates[-1].withColumnRenamed("page_id", "src")).select(F.col("dst").alias("page_id"), "x")
        iterates.append(scratch.keep(_sum_of(near, dim)))
    scratch.release()
    total = None
    for weight, vectors in zip(weights, iterates):
        if weight:
            part = vectors.select("page_id", F.transform("x", lambda x: x * weight).alias("x"))
            total = part if total is None else total.unionByName(part)
    summed = _sum_of(total, dim).where(F.exists("x", lambda x: x != 0)).withColumnRenamed("x", "embedding")
    return (_normalised(start).join(summed, "page_id", "left")
            .select("page_id", F.coalesce("embedding", "x").alias("embedding")))


def link_candidates(edges: DataFrame, emb: DataFrame) -> DataFrame:
    """One row per missing link u->v between pages that are linked the other way,
    or of which one is among the other's most related pages, with its features.

    Both directions of a pair have the same cosine, so the two vectors meet once."""
    e = edges.where(F.col("page_id") != F.col("link_id"))
    ends = [F.least("page_id", "link_id").alias("a"), F.greatest("page_id", "link_id").alias("b")]
    linked = e.select(*ends, (F.col("page_id") < F.col("link_id")).alias("ab"), (F.col("page_id") > F.col("link_id")).alias("ba"),
                      F.lit(0).cast("long").alias("common"))
    near = (related_pages(edges, RELATED).withColumnRenamed("related_id", "link_id")
            .select(*ends, F.lit(False).alias("ab"), F.lit(False).alias("ba"), F.col("shared").alias("common")))
    pairs = (linked.unionByName(near).groupBy("a", "b")
             .agg(F.max("ab").alias("ab"), F.max("ba").alias("ba"), F.max("common").alias("common"))
             .where(~(F.col("ab") & F.col("ba"))))
    pages = emb.join(G.degrees(e), "page_id", "left").select(
        "page_id", "embedding", *[F.log1p(F.coalesce(f"{way}_degree", F.lit(0))).alias(way) for way in ("out", "in")])

    def end(name):
        return pages.select(*[F.col(c).alias(name if c == "page_id" else f"{name}_{c}") for c in pages.columns])
    cos = F.aggregate(F.zip_with("a_embedding", "b_embedding", lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    met = pairs.join(end("a"), "a").join(end("b"), "b").withColumn("cosine", cos)

    def missing(u, v):
        return F.when(~F.col(u + v), F.struct(F.col(u).alias("u"), F.col(v).alias("v"), F.col(v + u).cast("double").alias("linked_back"),
                                              F.col(f"{u}_out").alias("log_u_out"), F.col(f"{v}_in").alias("log_v_in")))
    return (met.select("cosine", F.log1p("common").alias("log_common"),
                       F.explode(F.array_compact(F.array(missing("a", "b"), missing("b", "a")))).alias("link"))
            .select("link.u", "link.v", "link.linked_back", "cosine", "link.log_u_out", "link.log_v_in", "log_common"))


FEATURES = ["linked_back", "cosine", "log_u_out", "log_v_in", "log_common"]


def link_prediction(edges: DataFrame, emb: DataFrame, holdout: float = 0.2, seed: int = 5):
    """Score the missing links between pages that are linked one way or closely related.

    Returns (scores, auc): scores is (page_id, link_id, score) for every such
    link page_id->link_id.  The model learns to find the share ``holdout`` of the
    links that is hidden from it; auc is the area under the ROC curve on the
    same share of the candidates, which it doesn't learn from."""
    scratch = Scratch(edges.sparkSession, "link_prediction")
    edges, emb = scratch.keep(edges.select("page_id", "link_id").distinct()), scratch.keep(emb)
    hidden = _uniform_pair("page_id", "link_id", seed) < holdout
    seen = edges.where(~hidden)
    found = edges.where(hidden).select(F.col("page_id").alias("u"), F.col("link_id").alias("v"), F.lit(1.0).alias("label"))
    examples = scratch.keep(link_candidates(seen, scratch.keep(page_embeddings(seen))).join(found, ["u", "v"], "left")
                            .withColumn("label", F.coalesce("label", F.lit(0.0))))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    assembled = assembler.transform(examples)
    held = _uniform_pair("u", "v", seed + 1) < holdout
    train, test = assembled.where(~held), assembled.where(held)
    model = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label").fit(train)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
            model.transform(test))
    scored = model.transform(assembler.transform(link_candidates(edges, emb)))
    scores = scored.select(F.col("u").alias("page_id"), F.col("v").alias("link_id"),
                           _prob_of_one(F.col("rawPrediction")).alias("score"))
    return scores, auc


def _uniform_pair(a: str, b: str, seed: int):
    return (F.pmod(F.xxhash64(a, b, F.lit(seed)), F.lit(1 << 53)).cast("double")) / float(1 << 53)


def _prob_of_one(raw):
    """Probability of label 1 from the logistic model's raw margin, without
    a Python UDF: 1 / (1 + exp(-margin))."""
    from pyspark.ml.functions import vector_to_array
    margin = vector_to_array(raw)[1]
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
