"""Byte-level BPE: encode texts to token ids with character offsets, and back.

A vocabulary of byte strings with ranks is loaded into the tokenizers library,
whose byte-level models spell every byte as a printable character.  Texts go
through it in Arrow batches.  Decoding reverses the byte table; a character may
be split over several tokens, so bytes are joined before they become text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# Pieces that are encoded one by one: contractions, words, numbers, other signs, white space
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHUNK = 200  # texts encoded at once
_MAX_PIECES = 1_000_000  # known pieces of a task, which then starts afresh


def read_ranks(path: str) -> bytes:
    """The vocabulary file: a base64 byte string and its rank on every line."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Byte string to rank, which is also the token's id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def byte_table() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_tokenizer(ranks: bytes):
    """A tokenizer of single pieces that merges in the order of ranks."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    known, table = parse_ranks(ranks), byte_table()

    def spell(token: bytes) -> str:
        return "".join(map(table.__getitem__, token))

    merges = []
    for token, _ in sorted(known.items(), key=lambda x: x[1]):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in known and token[i:] in known]
        merges += [(spell(a), spell(b)) for a, b in sorted(halves, key=lambda x: (known[x[0]], known[x[1]]))]
    tokenizer = Tokenizer(models.BPE({spell(t): i for t, i in known.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """The bytes of every id, read back through the byte table."""
    back = {char: byte for byte, char in byte_table().items()}
    vocabulary = load_tokenizer(ranks).get_vocab()
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(map(back.__getitem__, token))
    return found


class Encoder:
    """Encodes texts piece by piece; each different piece goes through the tokenizer once."""

    def __init__(self, ranks: bytes):
        import regex

        self._tokenizer = load_tokenizer(ranks)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._token_size = np.array([len(t) for t in token_bytes(ranks)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids, self._starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self._place]
        if len(self._place) + len(new) > _MAX_PIECES:
            self._forget()
            new = list(pieces)
        if new:
            found = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new)), strict=True))
            self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(sizes)))
            self._ids = np.concatenate((self._ids, np.array(found.ids, np.int32)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and where each text's ids begin, with the end."""
        pieces = [self._pieces(text) for text in texts]
        self._learn(set().union(*pieces))
        at = np.fromiter(map(self._place.__getitem__, chain.from_iterable(pieces)), np.int64)
        sizes = self._starts[at + 1] - self._starts[at]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self._ids[np.arange(upto[-1]) + np.repeat(self._starts[at] - upto[:-1], sizes)]
        return ids, upto[np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int64)]

    def offsets(self, texts: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token in its text, and the one after its last.

        Tokens end at bytes; a byte belongs to the character that began last."""
        raw = [np.frombuffer(text.encode("utf-8"), np.uint8) for text in texts]
        begins = np.concatenate([np.empty(0, np.uint8), *raw]) & 0xC0 != 0x80
        # characters begun up to each byte, and before the first byte of each byte's text
        begun = np.cumsum(begins)
        before = np.repeat(np.cumsum([0, *map(len, texts)])[:-1], [len(r) for r in raw])
        end = np.cumsum(self._token_size[ids])
        first, last = end - self._token_size[ids], end - 1
        return (begun[first] - 1 - before[first]).astype(np.int32), (begun[last] - before[last]).astype(np.int32)


def encode_texts(docs: DataFrame, ranks: bytes, offsets: bool = True, verify: bool = False) -> DataFrame:
    """The rows of ``docs`` with token ids, and each token's first character and
    the one after its last if ``offsets`` is set.

    Takes ``text``, where null counts as empty and an empty text has no tokens.
    With ``verify`` every text's ids are decoded again, and a text that comes out
    different is an error.  Tokens that share a split character share its place.  Columns of ``docs`` named
    like the new ones are replaced."""
    new = ["ids", "starts", "ends"] if offsets else ["ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                rows = batch.slice(at, _CHUNK)
                texts = [text or "" for text in rows.column("text").to_pylist()]
                ids, begin = encoder.encode(texts)
                if verify and decode_ids(ids, ranks) != "".join(texts).encode("utf-8"):
                    raise ValueError("tokens don't decode to their text")
                lists = [ids, *(encoder.offsets(texts, ids) if offsets else ())]
                arrays = [pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(x, pa.int32())) for x in lists]
                yield pa.RecordBatch.from_arrays([*rows.columns, *arrays], [*rows.schema.names, *new])

    rest = docs.drop(*new).withColumn("text", F.col("text").cast("string"))
    return rest.mapInArrow(run, StructType([*rest.schema, *[StructField(name, ArrayType(IntegerType())) for name in new]]))


def decode_ids(ids: np.ndarray, ranks: bytes) -> bytes:
    """The bytes that token ids stand for; an unknown id is an error."""
    return b"".join(map(token_bytes(ranks).__getitem__, ids.tolist()))


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``encoded`` with ``decoded`` (binary), the bytes of their ``ids``;
    null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                rows = batch.slice(at, _CHUNK)
                decoded = [decode_ids(x.values.to_numpy(), ranks) if x.is_valid else b"" for x in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.binary())],
                                                 [*rows.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(run, StructType([*rest.schema, StructField("decoded", BinaryType())]))
