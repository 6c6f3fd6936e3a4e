"""The twelve-page wiki: every stage of graph building and the ranks."""

import pytest

from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators import rank as R
from linkrank.operators import report as T
from linkrank.operators.rank import PageRankLoop, SnapshotStore
from tests.wiki_samples import TWELVE


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(h,) for h in TWELVE], "html string")


@pytest.fixture(scope="module")
def linked(raw):
    return X.linked_pages(X.read_page_lines(raw))


def test_articles(raw):
    arts = X.filter_articles(X.extract_page_fields(X.read_page_lines(raw)))
    assert sorted(r.page_id for r in arts.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 12]


def test_linked_pages(linked):
    got = {r.page_id: r.outlinks_count for r in linked.collect()}
    assert got == {1: 4, 2: 1, 3: 4, 4: 1, 5: 2, 6: 2, 7: 1, 12: 1}
    assert G.linked_page_count(linked).first().n0 == 8


def test_pairs_and_edges(linked):
    pairs = G.resolve_links(G.explode_outlinks(linked), G.title_dictionary(linked))
    assert pairs.count() == 11
    edges = G.distinct_edges(pairs)
    assert edges.count() == 10
    assert sorted(map(tuple, G.edges_from_linked(linked).collect())) == sorted(map(tuple, edges.collect()))


def test_adjacency(linked):
    e = G.edges_from_linked(linked)
    out_adj = {r.page_id: r.links for r in G.out_adjacency(e).collect()}
    assert out_adj == {1: [2, 3, 7], 2: [3], 3: [1, 3], 4: [5], 5: [1, 6], 6: [1]}
    in_adj = {r.page_id: r.links for r in G.in_adjacency(e).collect()}
    assert in_adj == {1: [3, 5, 6], 2: [1], 3: [1, 2, 3], 5: [4], 6: [5], 7: [1]}
    core = G.core_vertices(G.out_adjacency(e), e)
    assert sorted(r.page_id for r in core.collect()) == [1, 2, 3, 5, 6]


EXPECTED = {
    1: {0: 0.125, 1: 0.2425, 2: 0.1961927083, 20: 0.1163043833},
    2: {0: 0.125, 1: 0.0654166667, 2: 0.0987083333, 20: 0.0629854288},
    3: {0: 0.125, 1: 0.2247916667, 2: 0.2498489583, 20: 0.2028637791},
    5: {0: 0.125, 1: None, 2: None, 20: None},
    6: {0: 0.125, 1: 0.083125, 2: None, 20: None},
}


def _check(ranks, step):
    got = {r.page_id: r.pagerank for r in ranks.collect()}
    for pid, by_step in EXPECTED.items():
        want = by_step[step]
        if want is None:
            assert got[pid] is None, (pid, step)
        else:
            assert got[pid] == pytest.approx(want, abs=1e-10), (pid, step)


def test_seed_and_single_step(linked):
    state = G.build_graph(linked)
    _check(state, 0)
    one = R.pagerank_step(state)
    _check(one, 1)
    _check(R.pagerank_step(one), 2)


def test_loop_twenty_steps(spark, linked, out_dir):
    state = G.build_graph(linked)
    loop = PageRankLoop(state, store=SnapshotStore(spark, out_dir))
    ranks = loop.run(20)
    _check(loop.state(ranks), 20)
    loop.release()


def test_a_then_b_steps_equal_a_plus_b(spark, linked):
    state = G.build_graph(linked)
    loop = PageRankLoop(state)
    seven = loop.run(7)
    mid = loop.state(seven)
    loop2 = PageRankLoop(mid)
    twenty = loop2.run(13)
    _check(loop2.state(twenty), 20)
    loop.release()
    loop2.release()


def test_report_order(linked):
    state = G.build_graph(linked)
    loop = PageRankLoop(state)
    final = loop.state(loop.run(20))
    report = T.top_pages(final, G.title_dictionary(linked)).collect()
    assert [r.title for r in report] == ["Gamma", "Alpha", "Beta", "Orphan", "Chain"]
    assert [r.position for r in report] == [1, 2, 3, 4, 5]
    loop.release()


def test_empty_graph(spark):
    raw = spark.createDataFrame([("<page><title>A</title><ns>0</ns><id>1</id><text>x</text></page>",)],
                                "html string")
    state = G.build_graph(X.linked_pages(X.read_page_lines(raw)))
    assert state.count() == 0
    loop = PageRankLoop(state)
    assert loop.state(loop.run(3)).count() == 0
    loop.release()


def test_null_spreads_and_floor(linked):
    state = G.build_graph(linked)
    loop = PageRankLoop(state)
    prev_nulls = 0
    ranks = None
    for _ in range(5):
        ranks = loop.next_step(ranks) if ranks is not None else loop.first_step()
        rows = ranks.collect()
        nulls = sum(1 for r in rows if r.pagerank is None)
        assert nulls >= prev_nulls
        prev_nulls = nulls
        assert all(r.pagerank >= 0.15 / 5 - 1e-15 for r in rows if r.pagerank is not None)
        assert sum(r.pagerank for r in rows if r.pagerank is not None) <= 1 + 1e-12
    loop.release()
