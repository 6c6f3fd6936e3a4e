"""Exact duplicates through a cuckoo-filter index of live digests.

The index is split into shards by digest.  A shard is a cuckoo filter of short
fingerprints over the digests of live texts, beside the bucketed content: the
digest, newest document and group size of every live text.  A new digest probes
the filter first; most texts are new and end there.  A hit is looked up in the
content, which alone decides.  A full filter doubles and is rebuilt from the
stored keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.rows import NO_ID
from linkrank.llm.words import lower_ascii
from linkrank.operators.iterative import Scratch

SHARD_ROWS = 50_000
SALTS = 16


class CuckooIndex:
    """Live digests with what is stored for each, behind a cuckoo filter."""

    SLOTS, KICKS = 4, 200

    def __init__(self, expected: int = 1024):
        self._rows = max(1, 1 << int(np.ceil(np.log2(max(expected, 1) / (0.8 * self.SLOTS)))))
        self._filter: list[list[int]] = [[] for _ in range(self._rows)]
        self.content: dict[bytes, tuple] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") % self._rows
        return mark, first, self._other(first, mark)

    def _other(self, row: int, mark: int) -> int:
        return row ^ (mark * 0x5BD1E995 % self._rows)

    def _place(self, digest: bytes) -> bool:
        mark, row, other = self._places(digest)
        for at in (row, other):
            if len(self._filter[at]) < self.SLOTS:
                self._filter[at].append(mark)
                return True
        for kick in range(self.KICKS):
            bucket = self._filter[row]
            bucket[kick % self.SLOTS], mark = mark, bucket[kick % self.SLOTS]
            row = self._other(row, mark)
            if len(self._filter[row]) < self.SLOTS:
                self._filter[row].append(mark)
                return True
        return False

    def _grow(self) -> None:
        """Double the filter until every stored key has a place."""
        placed = False
        while not placed:
            self._rows *= 2
            self._filter = [[] for _ in range(self._rows)]
            placed = all(map(self._place, self.content))

    def get(self, digest: bytes) -> tuple | None:
        """What is stored for a live digest; the filter answers for most others."""
        mark, row, other = self._places(digest)
        if mark in self._filter[row] or mark in self._filter[other]:
            return self.content.get(digest)
        return None

    def put(self, digest: bytes, value: tuple) -> None:
        """Insert a digest, or replace what is stored for a live one."""
        is_new = self.get(digest) is None
        self.content[digest] = value
        if is_new and not self._place(digest):
            self._grow()

    def delete(self, digest: bytes) -> None:
        """Forget a live digest; does nothing for any other."""
        if self.get(digest) is None:
            return
        del self.content[digest]
        mark, row, other = self._places(digest)
        self._filter[row if mark in self._filter[row] else other].remove(mark)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # bytes.lower() changes A-Z only
        texts = (hashlib.sha256((t or "").encode("utf-8", "surrogatepass").lower()).digest() for t in batch["text"])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": list(texts)})


def _indexed(shard: pd.DataFrame) -> pd.DataFrame:
    """Put one shard's rows into an index; a newer row replaces the live one of its text."""
    index = CuckooIndex(len(shard))
    for digest, newest, count in zip(shard["digest"], shard["newest"], shard["count"], strict=True):
        live = index.get(digest)
        if live is not None:
            index.delete(digest)
            newest, count = max(live[0], newest), live[1] + count
        index.put(digest, (newest, count))
    rows = [(digest, newest, count) for digest, (newest, count) in index.content.items()]
    return pd.DataFrame(rows, columns=["digest", "keep_id", "group_size"])


def live_texts(digests: DataFrame, rows: int) -> DataFrame:
    """digest, keep_id (largest doc_id) and group_size of every text.

    ``rows`` is the number of rows in ``digests``, which sets the number of shards.
    The rows of a text are summed in up to ``SALTS`` parts first, so that no shard
    receives all rows of a frequent one."""
    shards = 1 + rows // SHARD_ROWS
    parts = (digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
             .agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("count")))
    return (parts.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards))).groupBy("shard")
            .applyInPandas(_indexed, "digest binary, keep_id bigint, group_size bigint"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``.

    Takes ``doc_id`` and ``text``.  Texts are equal when identical after
    lower-casing A-Z only; null counts as empty.  Of equal texts the row with
    the largest doc_id stays, and so does every row that repeats that id.  Rows
    without a doc_id come before all others: they stay if no row of their text
    has one."""
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    digests = scratch.keep(texts.mapInPandas(_digests, "doc_id bigint, digest binary"))
    found = digests.join(live_texts(digests, digests.count()), "digest")
    return found.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"),
        "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that exact_duplicates does not keep.

    Rows are told apart by doc_id and text, so a row stays if only another one
    with its doc_id, or without a doc_id like it, is a copy."""
    copies = (exact_duplicates(docs).where("NOT kept")
              .select(F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy_text")).distinct())
    own_text = F.sha2(lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))), 256)
    same = F.col("doc_id").eqNullSafe(F.col("_copy_id")) & (F.col("_own_text") == F.col("_copy_text"))
    return docs.withColumn("_own_text", own_text).join(copies, same, "left_anti").select(docs.columns)
