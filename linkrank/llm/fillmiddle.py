"""Fill-in-middle: documents cut in three, with the middle moved to the end.

A text is cut between units: a run of ASCII letters, or any other character.  The
cuts are found in UTF-8 bytes, eight at a time.  A 64-bit word holds eight bytes, a
few additions and masks set the high bit of each byte that ends a unit, and a count
of those bits per word with a running sum leads to the word that holds the n-th
end.  Only that word is then searched for the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_ROWS = 256  # texts searched together


def _letters(x: np.ndarray) -> np.ndarray:
    """High bit of each byte that is an ASCII letter."""
    low = (x | _ONES * np.uint64(0x20)) & ~_HIGH  # seven bits, so that no sum below reaches the next byte
    from_a = low + _ONES * np.uint64(0x80 - ord("a"))
    after_z = low + _ONES * np.uint64(0x80 - ord("z") - 1)
    return from_a & ~after_z & ~x & _HIGH


class UnitEnds:
    """Where the units of several UTF-8 texts end, in the texts joined together."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.stops = np.cumsum(sizes)
        self.starts = self.stops - sizes
        self.joined = b"".join(texts)
        x = np.frombuffer(self.joined + bytes(8 + -len(self.joined) % 8), "<u8")
        letters = _letters(x)
        goes_on = x & ~(x << np.uint64(1)) & _HIGH  # bytes within a character
        following = [(m >> np.uint64(8)) | (np.append(m[1:], np.uint64(0)) << np.uint64(56)) for m in (letters, goes_on)]
        self._ends = _HIGH & ~((letters & following[0]) | following[1])
        last = self.stops[sizes > 0] - 1
        np.bitwise_or.at(self._ends, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
        self._upto = np.concatenate(([0], np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)))

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many units end before each byte."""
        mask = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self._upto[at >> 3] + np.bitwise_count(self._ends[at >> 3] & mask)

    def select(self, nth: np.ndarray) -> np.ndarray:
        """The byte after the end of the n-th unit, counted from 1."""
        word = np.searchsorted(self._upto, nth) - 1
        left, skip = self._ends[word], nth - self._upto[word] - 1
        for i in range(7):
            left = np.where(skip > i, left & (left - np.uint64(1)), left)
        return 8 * word + (np.bitwise_count(left ^ (left - np.uint64(1))).astype(np.int64) - 1) // 8 + 1


def _numbers(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers drawn from a document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearranged(texts: list[bytes], doc_ids: list[int | None], seed: int, percent: int, suffix_first: int,
               marks: tuple[str, str, str]) -> list[tuple]:
    """(units, form, characters in the prefix, in the middle, output) of each text."""
    units = UnitEnds(texts)
    first = units.before(units.starts)
    sizes = units.before(units.stops) - first
    drawn = np.array([_numbers(seed, i) for i in doc_ids], np.int64).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (sizes[:, None] + 1), axis=1)
    at = np.where(cuts > 0, units.select(np.maximum(first[:, None] + cuts, 1)), units.starts[:, None])
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)
    out = []
    for text, n, (a, b), start, stop, (_, _, change, order) in zip(
            texts, sizes.tolist(), at.tolist(), units.starts.tolist(), units.stops.tolist(), drawn.tolist(), strict=True):
        if not text or change % 100 >= percent or any(m.encode() in text for m in marks):
            out.append((n, "plain", None, None, text))
            continue
        prefix, middle, suffix = (units.joined[i:j] for i, j in ((start, a), (a, b), (b, stop)))
        spm = order % 100 < suffix_first
        parts = [prefix_mark, prefix, suffix_mark, suffix]
        out.append((n, "spm" if spm else "psm", len(prefix.decode("utf-8", "replace")), len(middle.decode("utf-8", "replace")),
                    b"".join([*(parts[2:] + parts[:2] if spm else parts), middle_mark, middle])))
    return out


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output for every row of ``docs``.

    Takes ``doc_id`` and ``text``; null counts as empty.  ``n`` is the number of
    units.  ``percent`` of the texts are cut at two places drawn from their doc_id and
    ``seed``, and any part may be empty.  Their form is psm (prefix, suffix, middle)
    or, for ``suffix_first`` percent of them, spm (suffix, prefix, middle).  All others
    stay as they are, in the form plain, and so do empty texts and those that
    contain one of the ``marks``.  A mark's first character must not occur in it again.
    Rows with equal ids and texts get equal results; rows without an id draw as one
    id does.  An empty table gives no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                found = rearranged([t or b"" for t in rows.column("text").to_pylist()], rows.column("doc_id").to_pylist(),
                                   seed, percent, suffix_first, marks)
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return (texts.mapInArrow(run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that fill_in_middle made ``output`` from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))
