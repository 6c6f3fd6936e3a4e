"""Document fingerprints by consistent weighted sampling of word pairs.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur.  Each of a fingerprint's samples draws one (term, step) so that two texts
draw the same with a chance equal to their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger (Ioffe, "Improved Consistent
Sampling, Weighted Minhash and L1 Sketching", ICDM 2010).

Per term and sample the method needs two gamma variates r and c and a uniform b.
They come from a fixed table, in a row that a hash of term and sample picks.  For
a weight w, step = floor(ln w / r + b), and the term with the least
ln c - r * (step - b + 1) is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from linkrank.llm.shingles import mix, word_hashes

SAMPLES = 128
_ROW_BITS = 16
_BLOCK = 4096  # terms compared at once, so a very long text needs little memory
_ODD = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(13)
_R = _random.gamma(2.0, 1.0, 1 << _ROW_BITS).astype(np.float32)
_B = _random.random(1 << _ROW_BITS, np.float32)
_AT_ONE = np.log(_random.gamma(2.0, 1.0, 1 << _ROW_BITS)).astype(np.float32) - _R * (1 - _B)  # value of a term with weight 1
_MULTIPLIERS = _random.integers(0, 2 ** 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def weighted_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's distinct word pairs, and how often each occurs.

    A-Z count as lower case.  A single word is a term of its own."""
    words = word_hashes(text)
    pairs = mix(words[:-1] * _ODD + words[1:]) if len(words) > 1 else words
    return np.unique(pairs, return_counts=True)


def sample_terms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 16-bit mark per sample for the (term, step) that it draws from a set of weighted terms."""
    least = np.full(SAMPLES, np.inf, np.float32)
    marks = np.zeros(SAMPLES, np.uint64)
    samples = np.arange(SAMPLES)
    for at in range(0, len(terms), _BLOCK):
        own, weight = terms[at:at + _BLOCK], weights[at:at + _BLOCK]
        row = ((_MULTIPLIERS[:, None] * own) >> np.uint64(64 - _ROW_BITS)).view(np.int64)  # samples x terms
        value = _AT_ONE.take(row)
        more = np.flatnonzero(weight != 1)  # a weight of 1 has step 0
        again = row[:, more]
        r = _R.take(again)
        value[:, more] -= r * np.floor(np.log(weight[more]).astype(np.float32) / r + _B.take(again))
        drawn = value.argmin(1)
        lowest, rows = value[samples, drawn], row[samples, drawn]
        step = np.floor(np.log(weight[drawn]).astype(np.float32) / _R[rows] + _B[rows]).astype(np.int64).view(np.uint64)
        marks = np.where(lowest < least, mix(own[drawn] + step * _ODD), marks)
        least = np.minimum(lowest, least)
    return (marks >> np.uint64(48)).astype(np.uint16)


@lru_cache(maxsize=4)  # neighbouring rows often hold the same text
def fingerprint(text: str | None) -> bytes:
    """256 bytes that tell how similar a text is to others; none for a text without words."""
    terms, weights = weighted_terms(text)
    return sample_terms(terms, weights).astype("<u2").tobytes() if len(terms) else b""


def likeness(one: bytes, other: bytes) -> float:
    """Share of samples on which two fingerprints agree; two texts without words are alike."""
    if not one or not other:
        return float(one == other)
    return float(np.mean(np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")))


def fingerprint_documents(docs: DataFrame, compared: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``docs`` with the fingerprint of their ``text``, and for each text
    column named in ``compared`` its fingerprint_<name> and near_<name>, its likeness
    to ``text``.  The texts themselves are left out, and columns named like the new
    ones are replaced.

    Fingerprints are hexadecimal.  Null counts as empty, and texts without words have
    the empty fingerprint, which is like no other.  Equal texts have equal
    fingerprints, whatever their rows hold besides.  An empty table gives no rows."""
    texts = ["text", *compared]
    new = {"fingerprint": StringType(), **{f"fingerprint_{c}": StringType() for c in compared},
           **{f"near_{c}": DoubleType() for c in compared}}
    rest = docs.drop(*texts, *new)
    names = [*rest.columns, *new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[fingerprint(text.as_py()) for text in row] for row in zip(*batch.columns[-len(texts):], strict=True)]
            marks = [pa.array([row[i].hex() for row in found], pa.string()) for i in range(len(texts))]
            near = [pa.array([likeness(row[0], row[i]) for row in found], pa.float64()) for i in range(1, len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-len(texts)], *marks, *near], names)

    schema = StructType([*rest.schema, *[StructField(name, kind) for name, kind in new.items()]])
    return docs.select(*[docs[c] for c in rest.columns], *[docs[c].cast("string") for c in texts]).mapInArrow(run, schema)
