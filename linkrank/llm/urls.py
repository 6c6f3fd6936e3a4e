"""URL filters: host and path rules, and a learned verdict for every other URL.

The model is a logistic regression on hashed character n-grams of host and path.
It learns from a small table of URLs with known verdicts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"
# host and path start of known sites, with the verdict on the pages below them
RULES = (("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW),
         ("net/es/", BLOCK), ("net/fr/", BLOCK))
GRAM_CHARS = 3
FEATURES = 1 << 14
TRAINING_ROWS = 5_000  # labelled URLs that the model is fitted on, at most


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return lower_ascii(host), F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits host (or a parent domain) and path, and its verdict."""
    found = verdict = F.lit(None).cast("string")
    for rule, says in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by the part they come from."""
    def of(part: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - GRAM_CHARS + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(GRAM_CHARS))))
    return F.concat(of(host, "h"), of(path, "p"))


def _with_features(urls: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(urls.withColumn("grams", _grams(F.col("host"), F.col("path")))).drop("grams")


def _training_rows(labelled: DataFrame) -> DataFrame:
    """Up to half of TRAINING_ROWS distinct URLs of each verdict, first by a hash of the URL.

    The URLs are counted first, so only those whose hash can be among the first are sorted."""
    urls = (labelled.where(F.col("verdict").isNotNull())
            .select("host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label")).distinct()
            .withColumn("place", F.xxhash64("host", "path")))
    most = TRAINING_ROWS // 2
    counts = {r.label: r["count"] for r in urls.groupBy("label").count().collect()}

    def first(label: float) -> DataFrame:
        share = min(1.0, (most + 10 * most ** 0.5) / max(counts.get(label, 0), 1))
        near = urls.where((F.col("label") == label) & (F.col("place") / 2.0 ** 64 + 0.5 <= share))
        return near.orderBy("place", "host", "path").limit(most)
    return first(0.0).unionByName(first(1.0))


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit on (host, path, verdict) rows; None unless both verdicts occur."""
    examples = _with_features(_training_rows(labelled)).select("features", "label").persist()
    try:
        if examples.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(regParam=0.01, maxIter=30).fit(examples)
    finally:
        examples.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               labelled: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    Takes ``page_id`` and ``url``.  A null url, or one without ``://``, has an empty
    host and path.  ``rule`` is the longest that fits, else null, and then the
    model gives the verdict.  ``labelled`` (url, verdict) is the model's training
    table; without it, distinct URLs that the rules decide are.  If only one
    verdict is known there is nothing to learn, and other URLs are allowed."""
    def parts(table: DataFrame) -> DataFrame:
        host, path = split_url(F.col("url").cast("string"))
        return table.withColumn("host", host).withColumn("path", path)

    urls = parts(pages.select("page_id", "url")).drop("url")
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("rule", rule).withColumn("says", says)
    known = (parts(labelled.select("url", "verdict")) if labelled is not None else
             urls.select("host", "path", F.col("says").alias("verdict")))
    model = fit_url_model(known.select("host", "path", "verdict"))
    if model is None:
        return urls.select("page_id", "host", "path", "rule", F.coalesce("says", F.lit(ALLOW)).alias("verdict"))
    judged = model.transform(_with_features(urls))
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("says", learned).alias("verdict"))
