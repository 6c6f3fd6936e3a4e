"""Resample documents towards a target corpus by hashed n-gram importance weights.

Runs of words fall into a fixed number of buckets.  A bucket's gain is the
logarithm of how much more often the target's features fall into it than the
corpus's, as a whole number, and a document's weight is the sum of the gains of
its features.  Weight plus Gumbel noise, drawn from the document's id, turns the
highest scores into a sample without replacement.

Weights are summed bit-sliced.  The counts of a document's buckets become bit
planes, one bit per bucket, and so do the signed gains.  Two planes ANDed and
counted give the number of buckets that have both bits, and each such number
times a power of two adds up to the exact weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iterative import Scratch
from linkrank.operators.ordering import with_positions

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8


def feature_buckets(text: bytes | None, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words in a UTF-8 text, and the bucket of each run of 1 to ``longest`` words."""
    words = _WORD.findall((text or b"").lower())  # bytes.lower() changes A-Z only
    runs = chain.from_iterable(map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
                               for n in range(2, longest + 1))
    return len(words), np.fromiter(map(crc32, chain(words, runs)), np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = texts.select(F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that
    in the corpus, rounded down; every bucket counts one feature more than it has."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def _planes(values: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bits of non-negative or two's complement values: one row
    of packed 64-bit words per bit."""
    bits = (values >> np.arange(count)[:, None]) & 1
    packed = np.packbits(bits.astype(bool), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class BitSlicedGains:
    """Signed gains as bit planes, for exact sums over a document's bucket counts."""

    def __init__(self, gains: np.ndarray):
        width = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self._gains = _planes(gains, width)
        self._worth = np.array([2 ** i for i in range(width - 1)] + [-2 ** (width - 1)])  # the last plane is the sign
        self._buckets = len(gains)

    def weigh(self, buckets: np.ndarray) -> int:
        """Sum of the gains of the buckets, repeats counted."""
        if not len(buckets):
            return 0
        counts = np.bincount(buckets, minlength=self._buckets)
        planes = _planes(counts, int(counts.max()).bit_length())
        both = np.bitwise_count(planes[:, None] & self._gains).sum(2, dtype=np.int64)
        return int((both * self._worth).sum(1) @ (1 << np.arange(len(planes))))


def importance_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """doc_id, n_words, n_features, weight and text_hash for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = BitSlicedGains(gains)
        for batch in batches:
            found = [feature_buckets(text.as_py(), longest, len(gains)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([len(b) for _, b in found], pa.int64()), pa.array([planes.weigh(b) for _, b in found], pa.int64()),
                 batch.column("text_hash")], ["doc_id", "n_words", "n_features", "weight", "text_hash"])

    text = F.col("text").cast("string")
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.cast("binary").alias("text"),
                        F.xxhash64(text).alias("text_hash"))
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, text_hash bigint"))


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = MIN_WORDS,
                       seed: int = 2024, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score, rank and text_hash for every row of ``docs``.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; null texts
    have no features.  ``percent`` of the documents with at least ``min_words`` words
    are drawn, rounded down: those with the highest scores, ties to the smaller
    doc_id.  ``rank`` numbers them and is null for all others.  The noise of a row
    without a doc_id is that of an empty id, and such rows lose all ties.  Rows that
    repeat a doc_id are ranked one by one.  An empty table gives no rows."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = Scratch(docs.sparkSession, "importance").keep(importance_weights(docs, gains, longest))
    drawn = weighed.where(F.col("n_words") >= min_words).count() * percent // 100

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform))))
    order = [(F.col("n_words") >= min_words).desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(),
             F.col("text_hash").asc()]
    return with_positions(scored, order).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"), "text_hash")


def draw_by_importance(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that rank_by_importance draws, with all their columns.

    Rows with the same doc_id and text come together if one of them is drawn."""
    drawn = (rank_by_importance(docs, target, **options).where("rank IS NOT NULL")
             .select(F.col("doc_id").alias("_drawn_id"), F.col("text_hash").alias("_drawn_text")))
    same = (F.col("doc_id").cast("bigint").eqNullSafe(F.col("_drawn_id"))
            & (F.xxhash64(F.col("text").cast("string")) == F.col("_drawn_text")))
    return docs.join(drawn, same, "left_semi")
