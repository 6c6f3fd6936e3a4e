"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space, compared after
lower-casing A-Z.  A text's set holds its distinct runs of ``width`` words; a
shorter text has its whole word sequence as one shingle, and a text without
words has none.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 20  # bytes hashed at once, so a very long text needs little memory


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = np.cumprod(np.full(1024, _ODD, np.uint64), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(2 * n, _ODD, np.uint64), dtype=np.uint64)
    return _powers


def _slice_ends(raw: np.ndarray) -> list[int]:
    """Ends of slices of about ``_SLICE`` bytes that never cut a word."""
    ends, at = [], _SLICE
    while at < len(raw):
        space = np.flatnonzero(_SPACE[raw[at:at + _SLICE]])
        if len(space):
            ends.append(at + int(space[0]))
            at = ends[-1]
        at += _SLICE
    return [*ends, len(raw)]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash (uint64) per word, in order; A-Z hash like a-z."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, start = [], 0
    for end in _slice_ends(raw):
        part = raw[start:end]
        start = end
        space = _SPACE[part]
        letters = part[~space]
        if not len(letters):
            continue
        # a word starts where a letter follows white space or the slice's edge
        first = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        begin = first - np.cumsum(space)[first]
        length = np.diff(begin, append=len(letters))
        place = np.arange(len(letters)) - np.repeat(begin, length)
        values = _BYTE_VALUES[letters] * _powers_to(int(length.max()))[place]
        found.append(mix(np.add.reduceat(values, begin)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes (uint64) of the whole text."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    span = min(width, len(hashes))
    rows = len(hashes) - span + 1
    total = np.full(rows, span, np.uint64)
    for i in range(span):
        total = total * _ODD + hashes[i:i + rows]
    return np.unique(mix(total))
