"""Near-duplicate documents by SetSketch banding, confirmed on full shingle sets.

1. Every text becomes its set of word shingles, a digest of the set and a
   sketch.  Documents with equal sets share one node from here on.
2. Nodes that agree on all registers of a band may be similar.  Each is tied to
   the smallest node of the band's bucket, never to all of them, and connected
   ties form candidate groups that hold every possible link.
3. Inside a group the sketches' joint likelihood rules out pairs and the full
   sets decide the rest.  Groups beyond one task's size are worked in blocks:
   first all blocks meet a few shared members of the group, which joins most of
   it.  Then the members left over are compared with each other and with the
   joined part, two blocks to a task, so no task outgrows that size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.rows import NO_ID, numbered_rows
from linkrank.llm.setsketch import compare, sketch
from linkrank.llm.shingles import shingle_set
from linkrank.operators.algorithms import weakly_connected_components
from linkrank.operators.iterative import Scratch

_IMPLAUSIBLE = 25.0  # drop in log-likelihood beyond which a pair is not looked at
_SHARED_MEMBERS = 64
ROW_SHINGLES = 1024  # shingles of a text that a task counts as one row

log = logging.getLogger("linkrank")


def _sketched(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, width)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             sketch(found).view(np.int64) if len(found) else None))  # bands of four 16-bit registers
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], out], axis=1)
    return run


def _with_sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "grp": batch["grp"],
                                "shingles": [shingle_set(t, width).tobytes() for t in batch["text"]]})
    return run


def confirmed_components(nodes: np.ndarray, labels: np.ndarray, sets: list[np.ndarray],
                         threshold: float) -> np.ndarray:
    """For each row the smallest label among rows joined to it by links of at
    least ``threshold``, where rows of one label count as joined already."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sizes = np.array([len(s) for s in sets])
    registers = np.array([sketch(s) for s in sets]) if len(sets) > 2 else None
    roots = np.array([root(x) for x in labels.tolist()])
    # shingles numbered within the group, so a pair's overlap is a table lookup
    found, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbered, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(found), bool)
    for i in range(1, len(sets)):
        others = np.flatnonzero(roots[:i] != roots[i])
        others = others[np.minimum(sizes[i], sizes[others]) >= threshold * np.maximum(sizes[i], sizes[others])]
        if registers is not None and len(others):
            likely, drop = compare(registers[i], int(sizes[i]), registers[others], sizes[others], threshold)
            order = np.argsort(-likely, kind="stable")
            others = others[order][drop[order] < _IMPLAUSIBLE]
        if not len(others):
            continue
        inside[numbered[i]] = True
        for j in others.tolist():
            a, b = roots[i], roots[j]
            if a == b:
                continue
            shared = np.count_nonzero(inside[numbered[j]])
            if shared >= threshold * (sizes[i] + sizes[j] - shared):
                low, high = min(a, b), max(a, b)
                parent[high] = low
                roots[roots == high] = low
        inside[numbered[i]] = False
    return roots


def _joined(threshold: float):
    def run(unit: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in unit.groupby("grp", sort=False):
            sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
            found = confirmed_components(rows["node"].to_numpy(), rows["label"].to_numpy(), sets, threshold)
            out.append(pd.DataFrame({"node": rows["node"], "label": found}))
        return pd.concat(out)
    return run


def _candidate_groups(bands: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, grp): nodes tied through shared band values; single nodes are left out."""
    buckets = bands.groupBy("band", "value").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    ties = (bands.join(buckets.where("lo < hi").drop("hi"), ["band", "value"]).where("node > lo")
            .select(F.col("node").alias("page_id"), F.col("lo").alias("link_id")).distinct())
    groups = weakly_connected_components(ties)
    return scratch.keep(groups.select(F.col("page_id").alias("node"), F.col("component").alias("grp")))


def _merge_labels(rows: DataFrame) -> DataFrame:
    """(node, label) after joining rows that share a node or a label."""
    found = weakly_connected_components(rows.select(F.col("node").alias("page_id"), F.col("label").alias("link_id")))
    return found.select(F.col("page_id").alias("node"), F.col("component").alias("label"))


def _large_groups(members: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """(node, label) of the groups that span several blocks, each of about ``fit`` rows."""
    def compared(rows: DataFrame, *task: str) -> DataFrame:
        return (rows.select("grp", "node", "label", "shingles", *task).groupBy("grp", *task)
                .applyInPandas(_joined(threshold), "node bigint, label bigint"))

    def block(rows: Column, size: Column) -> tuple[Column, Column]:
        """Number of blocks for so many rows, and the block of a row."""
        blocks = F.ceil(rows / size).cast("int")
        return blocks, F.pmod(F.xxhash64("node"), blocks).cast("int")

    blocks, own = block(F.col("size"), F.col("fit"))
    shared = F.pmod(F.xxhash64("node", F.lit(1)), F.col("size")) < _SHARED_MEMBERS
    dealt = members.withColumn("label", F.col("node")).withColumn(
        "block", F.explode(F.when(shared, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))))
    labels = scratch.keep(_merge_labels(scratch.keep(compared(dealt, "block"))))

    counted = members.select("grp", "node", "size", "fit").join(labels, "node").groupBy("grp", "size", "fit", "label").count()
    main = (counted.groupBy("grp", "size", "fit").agg(F.max(F.struct("count", "label")).alias("top"))
            .select("grp", F.floor(F.col("fit") / 2).alias("half"), F.col("top.label").alias("main"), F.col("top.count").alias("joined"),
                    (F.col("size") - F.col("top.count")).alias("left")).where("left > 0"))
    # blocks of members left over come first, then those of the joined part, whose rows needn't meet each other
    (left_blocks, left_own), (joined_blocks, joined_own) = (block(F.col(rows), F.col("half")) for rows in ("left", "joined"))
    is_left = F.col("label") != F.col("main")
    own = F.when(is_left, left_own).otherwise(left_blocks + joined_own)
    others = F.sequence(F.lit(0), left_blocks - 1 + F.when(is_left, joined_blocks).otherwise(0))
    pairs = (members.join(labels, "node").join(main, "grp").withColumn("own", own)
             .withColumn("other", F.explode(others)).where("own != other")
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    links = scratch.keep(compared(pairs, "low", "high").where("node != label").distinct())
    return _merge_labels(links.unionByName(labels))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.75,
                    block_rows: int = 4096) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least
    ``threshold`` and name every document's connected component.

    Takes ``doc_id`` and ``text``; other columns are not read.  Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).
    A null, empty or blank text has no shingles and links with nothing; a row
    without doc_id has no component and is kept; rows that repeat a doc_id count
    as one document.  A task compares about ``block_rows`` texts at once, fewer if
    they are long.  A pair at exactly the threshold is missed by all 32 bands
    with a chance of about 1 in 100,000."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    sketched = scratch.keep(texts.mapInPandas(
        _sketched(width), "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"))
    full = sketched.where((F.col("n_shingles") > 0) & (F.col("doc_id") != NO_ID))
    firsts = full.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = scratch.keep(full.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "node"))
    bands = (full.join(nodes.where("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi")
             .select(F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "value")))
    groups = _candidate_groups(bands, scratch)

    # long texts count as several rows, so a task's memory doesn't grow with the length of texts
    weight = F.ceil(F.col("n_shingles") / ROW_SHINGLES)
    weights = (groups.join(full.select(F.col("doc_id").alias("node"), "n_shingles").dropDuplicates(["node"]), "node")
               .groupBy("grp").agg(F.count(F.lit(1)).alias("size"), F.sum(weight).alias("weight")))
    sizes = scratch.keep(weights.withColumn("fit", F.greatest(F.lit(2), F.floor(block_rows * F.col("size") / F.col("weight")))))
    total = sizes.agg(F.sum("weight").alias("weight"), F.max("size").alias("largest")).first()
    log.info("near duplicates: the largest group of candidates has %s texts", total.largest or 0)
    members = scratch.keep(texts.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
                           .withColumnRenamed("doc_id", "node")
                           .mapInPandas(_with_sets(width), "node bigint, grp bigint, shingles binary")
                           .join(sizes.drop("weight"), "grp"))
    units = max(1, math.ceil((total.weight or 0) / block_rows))
    small = (members.where("size <= fit").withColumn("label", F.col("node"))
             .withColumn("unit", F.pmod(F.xxhash64("grp"), F.lit(units)))
             .groupBy("unit").applyInPandas(_joined(threshold), "node bigint, label bigint"))
    large = members.where("size > fit")
    labels = small if large.isEmpty() else small.unionByName(_large_groups(large, threshold, scratch))
    labels = labels.groupBy("node").agg(F.min("label").alias("label"))

    components = (nodes.join(labels, "node", "left")
                  .groupBy("doc_id").agg(F.min(F.coalesce("label", "node")).alias("component_id")))
    out = (sketched.select("doc_id", "n_shingles").join(components, "doc_id", "left")
           .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without those that near_duplicates does not keep.

    One row of each group stays: that with the smallest doc_id or, in a table where
    ids are missing or repeat, the first in table order."""
    rows = numbered_rows(docs)
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")), **options)
    copies = found.where("NOT kept").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")
