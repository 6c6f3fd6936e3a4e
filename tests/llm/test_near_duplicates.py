"""Near-duplicate components against a comparison of all pairs."""

import itertools
import random

import numpy as np
import pytest

from linkrank.llm import neardup
from linkrank.llm.neardup import drop_near_duplicates, near_duplicates
from linkrank.llm.setsketch import compare, merge, sketch
from linkrank.llm.shingles import shingle_set, word_hashes
from linkrank.operators.iterative import Scratch

SCHEMA = "doc_id bigint, text string, source string, label string"


def plain_set(text, width=5):
    """Shingles as tuples of words, the slow way."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def all_pairs_components(texts):
    sets = {i: plain_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return label


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: unrelated ones, and families of copies with a few edits each."""
    rng = random.Random(5)
    found = [" ".join(f"v{rng.randrange(3000)}" for _ in range(rng.randrange(1, 90))) for _ in range(120)]
    for size in (2, 3, 5, 70):
        base = [f"b{rng.randrange(3000)}" for _ in range(100)]
        found += [edited(rng, base, rng.randrange(0, 5)) for _ in range(size)]
    found += ["", None, " \t\n", "one", "ONE", "one two", "É one two three four", "é one two three four"]
    rng.shuffle(found)
    return dict(enumerate(found))


@pytest.mark.parametrize("block_rows", [512, 16])
def test_components_equal_those_of_all_pairs(spark, texts, block_rows):
    rows = [(i, t, None, None) for i, t in texts.items()]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()
    want = all_pairs_components(texts)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(plain_set(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_tasks_stay_small_in_a_large_group_with_few_links(spark, monkeypatch):
    """Made-up texts in one candidate group: 380 unrelated ones and ten pairs of near copies."""
    rng = random.Random(12)
    texts = [" ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(390)]
    texts += [f"{t} more" for t in texts[:10]]
    compare_rows = neardup._joined

    def bounded(threshold):
        inner = compare_rows(threshold)

        def run(unit):
            if len(unit) > 200:
                raise ValueError(f"{len(unit)} rows in one task")
            return inner(unit)
        return run

    monkeypatch.setattr(neardup, "_joined", bounded)
    rows = [(i, 0, shingle_set(t, 5).tobytes(), len(texts), 80) for i, t in enumerate(texts)]
    members = spark.createDataFrame(rows, "node bigint, grp bigint, shingles binary, size bigint, fit bigint")
    got = neardup._large_groups(members, 0.75, Scratch(spark, "large-group"))
    assert {r.node: r.label for r in got.collect()} == all_pairs_components(dict(enumerate(texts)))


def test_long_texts_share_a_task_with_fewer_others(spark, monkeypatch):
    """Made-up texts of 8,000 words: 30 pairs of near copies, and a group of 20."""
    rng = random.Random(13)
    texts = [" ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(8000)) for _ in range(31)]
    texts = [f"{t} {end}" for t in texts[:30] for end in ("one", "two")] + [f"{texts[30]} {i}" for i in range(20)]
    compare_rows = neardup._joined

    def bounded(threshold):
        inner = compare_rows(threshold)

        def run(unit):
            if sum(map(len, unit["shingles"])) > 25 * 8 * 8000:
                raise ValueError(f"{len(unit)} long texts in one task")
            return inner(unit)
        return run

    monkeypatch.setattr(neardup, "_joined", bounded)
    monkeypatch.setattr(neardup, "_SHARED_MEMBERS", 2)
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), block_rows=64).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: min(i - i % 2, 60) for i in range(80)}


def test_odd_rows(spark):
    rows = [(1, "a b c", None, None), (1, "a b c", None, None), (None, "a b c", None, None), (2, "A\tb  c ", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dropping_keeps_the_other_columns(spark):
    rows = [(1, "a b c", "s", "x"), (2, "a b c", "s", "y"), (3, None, None, None)]
    got = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [rows[0], rows[2]]


def test_words_of_long_texts_are_never_cut():
    text = " ".join(f"Word{i}" for i in range(300_000))
    assert len(word_hashes(text)) == 300_000
    assert len(np.unique(word_hashes(text))) == 300_000
    assert word_hashes("ab")[0] == word_hashes(" x\nAB")[1]


def test_sketches_merge_and_tell_the_overlap():
    a, b = shingle_set(" ".join(map(str, range(1000)))), shingle_set(" ".join(map(str, range(200, 1200))))
    union = np.union1d(a, b)
    assert (merge(sketch(a), sketch(b)) == sketch(union)).all()
    likely, drop = compare(sketch(a), len(a), sketch(b)[None], np.array([len(b)]), 0.75)
    assert abs(likely[0] - len(np.intersect1d(a, b)) / len(union)) < 0.15
    assert drop[0] < 25
