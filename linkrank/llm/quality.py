"""Quality rules as a short-circuit cascade, ordered by rejection per cost.

Each rule rejects a text by one measure.  The cascade tests the rules one after
another and stops at the first that rejects, so their order changes the time
that a corpus takes and never which texts stay.  The order comes from a sample:
rules that reject many texts for little time go first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import let, words

MIN_WORDS = 50
SAMPLE_ROWS = 1000  # rows that the order of the rules is estimated on
_SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text that the rule turns away, and never null."""

    name: str
    rejects: Column


def _repeated_words(found: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are hashed, and only a text whose hashes repeat has them sorted."""
    starts = F.when(F.size(found) > 3, F.sequence(F.lit(0), F.size(found) - 3)).otherwise(
        F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(ordered, lambda window, i: (window["key"] == F.get(ordered, i - 1)["key"])
                        | (window["key"] == F.get(ordered, i + 1)["key"]))

    def covered(keys: Column) -> Column:
        windows = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        inside = F.transform(let(windows, with_equal_neighbour), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(inside)))

    return let(hashes, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys))
               .otherwise(0)).cast("bigint")


def text_measures(text: Column, found: Column) -> dict[str, Column]:
    """Counts that the rules are built on; ``found`` holds the text's words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(found).cast("bigint"),
        "word_chars": F.length(F.array_join(found, "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": let(found, _repeated_words),
    }


def base_rules(m: dict[str, Column]) -> list[Rule]:
    """Too short a text, and one that mostly repeats its own word windows."""
    return [Rule("short", m["n_words"] < MIN_WORDS),
            Rule("repetitive", 100 * m["n_repeat_words"] > 50 * m["n_words"])]


def style_rules(m: dict[str, Column], text: Column) -> list[Rule]:
    """Texts that are not running prose: symbols, shouting, odd words, repeated lines."""
    text = F.coalesce(text, F.lit(""))
    return [
        Rule("symbols", 10 * m["n_symbols"] > 3 * m["n_words"]),
        Rule("word_length", (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
        Rule("shouting", 10 * F.regexp_count(text, F.lit("!!")) > 3 * m["n_words"]),
        Rule("repeated_lines", 2 * m["n_dup_lines"] > F.size(F.split(text, "\n"))),
    ]


def order_rules(rules: list[Rule], docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by the share of sampled rows that they reject per second.

    The sample is kept in executor memory while each rule runs over it alone;
    the time of a job without a rule is taken off.  One task reads it and stops at
    the last row needed; a plain limit would fetch that many rows from every partition."""
    sample = docs.coalesce(1).limit(sample_rows).persist()

    def timed(rejects: Column) -> tuple[float, int]:
        best, hits = float("inf"), 0
        for _ in range(2):
            began = time.perf_counter()
            hits = sample.agg(F.count_if(rejects)).first()[0]
            best = min(best, time.perf_counter() - began)
        return best, hits

    try:
        timed(F.lit(False))
        idle, _ = timed(F.lit(False))
        merit = {}
        for rule in rules:
            seconds, hits = timed(rule.rejects)
            merit[rule.name] = hits / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -merit[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, null if none does.  Later
    rules are not computed for a row that an earlier one has rejected."""
    return F.coalesce(*[F.when(rule.rejects, rule.name) for rule in rules], F.lit(None).cast("string"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the text's measures, base_failed (a base rule rejects), kept (no
    rule rejects) and rejected_by for every row of ``docs``.

    Takes ``doc_id`` and ``text``.  A null or empty text has no words and fails
    as too short; repeated rows are judged alike, each on its own."""
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("words", words(F.col("text")))
    measures = text_measures(F.col("text"), F.col("words"))
    m = {name: F.col(name) for name in measures}
    style = order_rules(style_rules(measures, F.col("text")), found)
    base_failed = base_rules(m)[0].rejects | base_rules(m)[1].rejects
    return (found.select("doc_id", "text", *[c.alias(name) for name, c in measures.items()])
            .withColumn("base_failed", base_failed)
            .withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(
                first_rejection([r for rule in style for r in style_rules(m, F.col("text")) if r.name == rule.name])))
            .withColumn("kept", F.col("rejected_by").isNull()).drop("text"))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged."""
    text = F.col("text").cast("string")

    def rules(found: Column) -> list[Rule]:
        measures = text_measures(text, found)
        return [*base_rules(measures), *style_rules(measures, text)]

    order = [rule.name for rule in order_rules(rules(words(text)), docs.select("text"))]
    # the words are split once, and the rules that follow a rejection still cost nothing
    rejection = let(words(text), lambda found: first_rejection(
        sorted(rules(found), key=lambda rule: order.index(rule.name))))
    return docs.where(rejection.isNull())
