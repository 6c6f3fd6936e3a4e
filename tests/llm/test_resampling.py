"""Importance resampling compared with plain sums over a document's words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from linkrank.llm.resampling import BitSlicedGains, draw_by_importance, feature_buckets, rank_by_importance

TEXTS = [None, "", "—", "Ab ab-AB", "İx é É 9z", "a\x00b", "the cat sat " * 40, "cat " * 3000, "\n".join("xyz")]


def plain_features(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def plain_ranks(docs, target):
    corpus, wanted = (Counter(b for t in texts for b in plain_features(t)) for texts in (docs.values(), target))
    s_all, t_all = corpus.total(), wanted.total()

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000))))

    rows = {}
    for i, text in docs.items():
        found = plain_features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long_enough[:len(long_enough) * 10 // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_ranks_equal_plain_sums(spark, documents):
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choices(["the", "Cat", "né", "of", "x1", "rare"], k=rng.randrange(60))) for _ in range(300)]
    docs = dict(enumerate(texts))
    target = ["the cat of né", None, "rare rare"]
    got = rank_by_importance(documents(*docs.items()), spark.createDataFrame([(t,) for t in target], "text string"))
    want = plain_ranks(docs, target)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == want
    drawn = draw_by_importance(documents(*docs.items()), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(i for i in want if want[i][3])
    assert drawn.columns == ["doc_id", "text", "source", "kept"]


def test_bit_planes_add_up_exactly():
    rng = np.random.default_rng(1)
    for buckets in (1, 64, 1000):
        gains = rng.integers(-9000, 9000, buckets)
        for size in (0, 1, 5000):
            found = rng.integers(0, buckets, size)
            assert BitSlicedGains(gains).weigh(found) == gains[found].sum()
    assert BitSlicedGains(np.zeros(5, np.int64)).weigh(np.array([1, 1])) == 0


def test_longer_runs_of_words_are_features_too():
    words, found = feature_buckets(b"A b c", longest=3, buckets=1 << 32)
    assert words == 3 and found.tolist() == [zlib.crc32(x) for x in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")]


def test_odd_rows(spark, documents):
    target = spark.createDataFrame([("w",)], "text string")
    assert rank_by_importance(documents().limit(0), target).count() == 0
    long = "w " * 20
    got = rank_by_importance(documents((None, long), (None, long), (7, long), (7, long), (8, "w")), target.limit(0), percent=100)
    assert sorted((r["rank"] or 0) for r in got.collect()) == [0, 1, 2, 3, 4]
