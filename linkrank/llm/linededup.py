"""Line dedup: delete passages that an earlier document already holds.

Runs of lines that reach a minimum number of words are hashed.  Runs that long
are rare, so two documents that share one overlap.  Each shared run ties a later
document to the first one that holds it, never to all.  The two are aligned with
patience diff, and blocks of common lines are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.rows import NO_ID
from linkrank.operators.iterative import Scratch

MIN_BLOCK_WORDS = 20


def _anchors(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Longest increasing chain of places whose line occurs once in each side."""
    once_a, once_b = Counter(a.tolist()), Counter(b.tolist())
    place = {line: j for j, line in enumerate(b.tolist()) if once_b[line] == 1}
    tails, piles, back = [], [], {}
    for i, line in enumerate(a.tolist()):
        if once_a[line] != 1 or line not in place:
            continue
        pair = (i, place[line])
        at = bisect_left(tails, pair[1])
        back[pair] = piles[at - 1] if at else None
        tails[at:at + 1], piles[at:at + 1] = [pair[1]], [pair]
    chain, pair = [], piles[-1] if piles else None
    while pair:
        chain.append(pair)
        pair = back[pair]
    return chain[::-1]


def patience_blocks(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Common blocks (start in a, start in b, length) of a patience diff.

    Lines at the ends match first, then lines that are unique in both sides, and
    the parts between those are treated in the same way."""
    pairs, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            pairs.append((i_end, j_end))
        if i < i_end and j < j_end:
            chain = [(i + x, j + y) for x, y in _anchors(a[i:i_end], b[j:j_end])]
            pairs += chain
            if chain:
                edges = [(i - 1, j - 1), *chain, (i_end, j_end)]
                parts += [(x + 1, x2, y + 1, y2) for (x, y), (x2, y2) in zip(edges, edges[1:], strict=False)]
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(pairs):
        if blocks and (i, j) == (blocks[-1][0] + blocks[-1][2], blocks[-1][1] + blocks[-1][2]):
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _run_keys(lines: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """For each line, a hash of the shortest run from it that has ``least`` words,
    or 0 where the text ends before."""
    upto = np.concatenate(([0], np.cumsum(words)))
    ends = np.searchsorted(upto, upto[:-1] + least)
    keys = np.zeros(len(lines), np.int64)
    inside = np.flatnonzero(ends <= len(lines))
    for i in inside[words[inside] > 0].tolist():
        keys[i] = hash(tuple(lines[i:ends[i]].tolist()))  # of integers: the same in every process
    return keys


def repeated_lines(later: np.ndarray, words: np.ndarray, earlier: np.ndarray, earlier_runs: np.ndarray,
                   least: int) -> np.ndarray:
    """Places of lines in blocks of ``least`` words or more that ``earlier`` holds too.

    Passages that the later document moved or repeats don't align in one diff; their
    runs of lines are looked up among the earlier document's."""
    gone = np.zeros(len(later), bool)
    for i, _, n in patience_blocks(later, earlier):
        if words[i:i + n].sum() >= least:
            gone[i:i + n] = True
    upto = np.concatenate(([0], np.cumsum(words)))
    for i in np.flatnonzero(np.isin(_run_keys(later, words, least), earlier_runs)).tolist():
        gone[i:np.searchsorted(upto, upto[i] + least)] = True
    return np.flatnonzero(gone)


def _hashed_lines(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            rows = []
            for text in batch["text"]:
                raw = [line.strip() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
                lines = np.array([xxhash.xxh3_64_intdigest(line) for line in raw], np.uint64).view(np.int64)
                words = np.array([len(line.split()) for line in raw], np.int64)
                keys = np.unique(_run_keys(lines, words, least))
                rows.append((lines, words, keys[keys != 0]))
            out = pd.DataFrame(rows, columns=["lines", "words", "runs"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], out], axis=1)
    return run


def _aligned(least: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [repeated_lines(*row, least) for row in
                   zip(batch["lines"], batch["words"], batch["first_lines"], batch["first_runs"], strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "cut": cut})
    return run


def _rebuilt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, cut in zip(batch["text"], batch["cut"], strict=True):
            lines = (text or "").split("\n")
            gone = set() if cut is None else set(cut.tolist())
            kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            words = sum(len(lines[i].encode("utf-8", "surrogatepass").split()) for i in gone)
            rows.append((len(lines), len(gone), words, kept if text is not None else None))
        out = pd.DataFrame(rows, columns=["n_lines", "n_deleted_lines", "n_deleted_words", "text"], index=batch.index)
        yield pd.concat([batch[["doc_id"]], out], axis=1)


def delete_repeated_passages(docs: DataFrame, min_block_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """doc_id, n_lines, n_deleted_lines, n_deleted_words and the text that is left
    for every row of ``docs``.

    Takes ``doc_id`` and ``text``; the document with the smaller doc_id is the
    earlier one.  Lines are compared without white space at their ends.  Shorter
    blocks than ``min_block_words`` stay, and so do passages that only one document
    holds, however often.  A null text stays null; a row without doc_id stays as
    it is; of rows that share a doc_id, none is earlier than another."""
    scratch = Scratch(docs.sparkSession, "line-dedup")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    lined = scratch.keep(texts.where(F.col("doc_id") != NO_ID).mapInPandas(
        _hashed_lines(min_block_words),
        "doc_id bigint, lines array<bigint>, words array<bigint>, runs array<bigint>"))
    runs = lined.select("doc_id", F.explode("runs").alias("run"))
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    pairs = (runs.join(firsts.where("first < last").drop("last"), "run").where("doc_id > first")
             .select("doc_id", "first").distinct())
    sides = lined.select(F.col("doc_id").alias("first"), F.col("lines").alias("first_lines"),
                         F.col("runs").alias("first_runs"))
    cuts = (pairs.join(lined.select("doc_id", "lines", "words"), "doc_id").join(sides, "first")
            .mapInPandas(_aligned(min_block_words), "doc_id bigint, cut array<bigint>")
            .where(F.size("cut") > 0).groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut")))
    rebuilt = texts.join(cuts, "doc_id", "left").mapInPandas(
        _rebuilt, "doc_id bigint, n_lines bigint, n_deleted_lines bigint, n_deleted_words bigint, text string")
    return rebuilt.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
