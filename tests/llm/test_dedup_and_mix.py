"""Exact dedup, line dedup and source mixing on small tables with odd rows."""

import hashlib
import random

import pytest

from linkrank.llm.exactdedup import CuckooIndex, drop_exact_duplicates, exact_duplicates
from linkrank.llm.linededup import delete_repeated_passages
from linkrank.llm.mixing import draw_mix, mix_sources
from linkrank.llm.neardup import near_duplicates


def test_cuckoo_index_follows_a_dict():
    rng, index, plain = random.Random(2), CuckooIndex(8), {}
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for step in range(20_000):
        key = rng.choice(keys)
        if rng.random() < 0.6:
            index.put(key, (step, 1))
            plain[key] = (step, 1)
        else:
            index.delete(key)
            plain.pop(key, None)
    assert all(index.get(key) == plain.get(key) for key in keys)


def test_exact_duplicates(documents):
    docs = documents((1, "Ab"), (2, "aB"), (3, "É"), (4, "é"), (5, None), (6, ""), (6, ""), (None, "ab"), (None, "z"))
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 3, False),
                          (6, 6, 3, True), (6, 6, 3, True), (None, 2, 3, False), (None, None, 1, True)], key=str)
    digest = {r.doc_id: r.text_sha256 for r in exact_duplicates(docs).collect()}
    assert digest[3] == hashlib.sha256("É".encode()).hexdigest()
    assert {1, 5}.isdisjoint(r.doc_id for r in drop_exact_duplicates(docs).collect())
    assert exact_duplicates(documents().limit(0)).count() == 0


def test_only_copies_are_dropped_where_rows_share_an_id(documents):
    docs = documents((1, "Same"), (1, "own text"), (2, "same"), (None, "SAME"), (None, "alone"))
    left = sorted((r.text for r in drop_exact_duplicates(docs).collect()))
    assert left == ["alone", "own text", "same"]


def test_repeated_passages_leave_the_later_document(documents):
    def line(i):
        return " ".join(f"{i}w{k}" for k in range(12))

    passage = f"{line(1)}\n{line(2)}"
    docs = documents((1, f"own start\n{passage}\nown end"), (2, f"{line(5)}\n{passage}\n{line(3)}\n{passage}"),
                     (3, f"short line\n{line(1)}\nother"), (4, None), (5, ""), (6, f"{line(3)}\n{line(5)}"))
    left = {r.doc_id: r for r in delete_repeated_passages(docs).collect()}
    assert left[1].text == f"own start\n{passage}\nown end"
    assert left[2].text == f"{line(5)}\n{line(3)}" and left[2].n_deleted_words == 48
    assert left[3].text == f"short line\n{line(1)}\nother"  # twelve words are too few
    assert (left[4].text, left[5].text, left[6].n_deleted_lines) == (None, "", 0)


def fair_targets(sizes, weights, most):
    """Share the total by weight, again and again, until no source is above its limit."""
    left, full = float(sum(sizes.values())), {}
    while True:
        rest = [s for s in sizes if s not in full]
        fair = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        over = [s for s in rest if fair[s] > most * sizes[s]]
        if not over:
            return full | fair
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_fair_targets(documents):
    rng = random.Random(6)
    counts = {"a": 20, "b": 700, "c": 300, None: 400, "d": 5, "é": 100}
    rows = [(s, "w " * rng.randrange(0, 30)) for s, n in counts.items() for _ in range(n)]
    docs = documents(*[(i, text, s) for i, (s, text) in enumerate(rows)])
    sizes = {s: sum(len(t.split()) for x, t in rows if x == s) for s in counts}
    names = ["a", "b", "c", "d", "é", None]
    want = fair_targets(sizes, dict(zip(names, [5, 2, 1, 5, 2, 1], strict=True)), 3)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mix_sources(docs).collect())
    for s in counts:
        mine = [r for r in got if rows[r.doc_id][0] == s]
        assert {round(r.target, 3) for r in mine} == {round(want[s], 3)}
        assert sum(r.taken for r in mine) == pytest.approx(want[s], abs=60)
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) and r.source_size == sizes[s] for r in mine)
    assert sum(r.taken for r in got) <= sum(sizes.values())
    drawn = draw_mix(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in drawn} == {r.doc_id: r.taken // r.size for r in got if r.taken}


def test_mix_of_odd_tables(documents):
    assert mix_sources(documents().limit(0)).count() == 0
    got = mix_sources(documents((1, None, "a"), (2, "", None), (None, "x y", "a"), (3, "x", "a"), (3, "x", "a"))).collect()
    assert sorted(r.size for r in got) == [0, 0, 1, 1, 2] and sum(r.taken for r in got) <= 4


def test_rows_without_an_id_or_with_a_repeated_one_are_drawn(documents):
    docs = documents((None, "a b c", "s"), (None, "d e f", "s"), (3, "g h i", "s"), (3, "j k l m", "s"), (4, "", "s"))
    assert sorted(r.text for r in draw_mix(docs).collect()) == ["a b c", "d e f", "g h i", "j k l m"]


def test_large_ids_survive_beside_missing_ones(documents):
    big = 2 ** 60
    docs = documents((big + 1, "a b"), (big + 3, "c d"), (None, "e f"))
    for found in (delete_repeated_passages(docs), near_duplicates(docs)):
        assert {r.doc_id for r in found.collect()} == {big + 1, big + 3, None}
