"""Fingerprints: likeness follows the generalised Jaccard similarity of word pairs."""

import random
from collections import Counter

import pytest

from linkrank.llm.fingerprints import SAMPLES, fingerprint, fingerprint_documents, likeness


def plain_similarity(one, other):
    a, b = (Counter(zip(t.lower().split(), t.lower().split()[1:], strict=False)) for t in (one, other))
    return (a & b).total() / (a | b).total()


def test_likeness_follows_generalised_jaccard():
    rng = random.Random(8)
    gaps = []
    for _ in range(300):
        words = [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randrange(20, 400))]
        cut = rng.randrange(len(words))
        one, other = " ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(20)}" for _ in words[cut:]])
        gaps.append(likeness(fingerprint(one), fingerprint(other)) - plain_similarity(one, other))
    assert abs(sum(gaps) / len(gaps)) < 0.01  # no bias over all pairs
    assert sum(g * g for g in gaps) / len(gaps) < 0.25 / SAMPLES


def test_rows_keep_their_columns_and_equal_texts_their_fingerprints(documents):
    docs = documents((1, "One two three", "x"), (2, "one TWO  three", None), (3, None, ""), (4, "", " \n"), (5, "solo", "solo"),
                     (5, "é ß " * 30_000, "é ß"), (None, "one two three", "other words here"))
    got = fingerprint_documents(docs, ("source",)).collect()
    assert fingerprint_documents(docs, ("source",)).columns == [
        "doc_id", "kept", "fingerprint", "fingerprint_source", "near_source"]
    marks = [r.fingerprint for r in got]
    assert marks[0] == marks[1] == marks[6] and marks[2] == marks[3] == "" and len(set(marks)) == 4
    assert [r.near_source for r in got[2:5]] == [1.0, 1.0, 1.0] and got[1].near_source == 0.0
    assert got[6].near_source == pytest.approx(0, abs=0.05)
    assert fingerprint_documents(documents().limit(0)).count() == 0
