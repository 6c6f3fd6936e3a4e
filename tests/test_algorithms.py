"""Graph algorithms against plain-Python brute force on the sf0.01 graph."""

import os
from collections import defaultdict

import numpy as np
import pytest

from linkrank.operators import algorithms as A
from linkrank.plans.common import edges as wiki_edges
from linkrank.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def graph(spark, tables):
    e = wiki_edges(spark, tables)
    rows = [(r.page_id, r.link_id) for r in e.collect()]
    return e, rows


def _verts(rows):
    return sorted({a for a, _ in rows} | {b for _, b in rows})


def _pagerank(rows, weights=None, d=0.85, seeds=None):
    vs = _verts(rows)
    idx = {v: i for i, v in enumerate(vs)}
    n = len(vs)
    out = defaultdict(float)
    w = weights or {e: 1.0 for e in rows}
    for (a, b), x in w.items():
        out[a] += x
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[idx[b], idx[a]] += x / out[a]
    dangling = np.array([1.0 if out[v] == 0 else 0.0 for v in vs])
    tel = np.full(n, 1.0 / n) if seeds is None else seeds
    x = tel.copy()
    for _ in range(3000):
        x = (1 - d) * tel + d * (m @ x + tel * (dangling @ x))
    return {v: x[idx[v]] for v in vs}


def test_textbook_pagerank(graph):
    e, rows = graph
    got = {r.page_id: r.pagerank for r in A.textbook_pagerank(e).collect()}
    want = _pagerank(rows)
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_weighted_pagerank(spark, tables):
    from linkrank.plans.graphalgo import weighted_pagerank
    from linkrank.plans.linkgraph import resolve_links
    pairs = [(r.page_id, r.link_id) for r in resolve_links(spark, tables).collect()]
    w = defaultdict(float)
    for p in pairs:
        w[p] += 1.0
    want = _pagerank(list(w), weights=dict(w))
    got = {r.page_id: r.pagerank for r in weighted_pagerank(spark, tables).collect()}
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-6)


def test_personalized_pagerank(spark, tables, graph):
    e, rows = graph
    seeds = read_table(spark, tables, "topic_pages")
    got = defaultdict(dict)
    for r in A.personalized_pagerank(e, seeds).collect():
        got[r.topic][r.page_id] = r.score
    vs = _verts(rows)
    idx = {v: i for i, v in enumerate(vs)}
    by_topic = defaultdict(dict)
    for r in seeds.collect():
        if r.page_id in idx:
            by_topic[r.topic][r.page_id] = r.weight
    assert set(got) == set(by_topic)
    for topic, sw in by_topic.items():
        tel = np.zeros(len(vs))
        for v, wt in sw.items():
            tel[idx[v]] = wt
        tel /= tel.sum()
        want = _pagerank(rows, seeds=tel)
        reach = {v for v, x in want.items() if x > 0}
        assert set(got[topic]) == reach
        for v in reach:
            assert got[topic][v] == pytest.approx(want[v], rel=1e-6)
        assert sum(got[topic].values()) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_settles_in_80_steps(graph):
    """Plain steps need over 100."""
    e, rows = graph
    got = A.stationary_pagerank(e.selectExpr("page_id", "link_id", "1D AS w"), max_steps=80).collect()
    want = _pagerank(rows)
    assert {r.page_id: r.pagerank for r in got} == pytest.approx(want, rel=1e-6)


def test_mentions_weigh_in_80_steps(graph):
    e, rows = graph
    weights = {(a, b): 1.0 + (a + b) % 3 for a, b in rows}
    got = A.stationary_pagerank(e.selectExpr("page_id", "link_id", "1D + (page_id + link_id) % 3 AS w"), max_steps=80).collect()
    assert {r.page_id: r.pagerank for r in got} == pytest.approx(_pagerank(rows, weights=weights), rel=1e-6)


def test_topics_settle_in_80_steps(spark, graph, monkeypatch):
    """Three topics, of which two fit in a row."""
    monkeypatch.setattr(A, "TOPICS_PER_ROW", 2)
    e, rows = graph
    vs = _verts(rows)
    picked = {"a": vs[:1], "b": vs[5:8], "c": vs[-2:]}
    seeds = spark.createDataFrame([(t, v, 2.0) for t, pages in picked.items() for v in pages], "topic string, page_id bigint, weight double")
    got = defaultdict(dict)
    for r in A.personalized_pagerank(e, seeds, max_steps=80).collect():
        got[r.topic][r.page_id] = r.score
    for topic, pages in picked.items():
        want = _pagerank(rows, seeds=np.array([(v in pages) / len(pages) for v in vs]))
        assert got[topic] == pytest.approx({v: x for v, x in want.items() if x > 0}, rel=1e-6)


@pytest.mark.parametrize("part_rows", [1_000_000, 5])
def test_hits(graph, part_rows):
    e, rows = graph
    vs = _verts(rows)
    idx = {v: i for i, v in enumerate(vs)}
    a = np.zeros((len(vs), len(vs)))
    for s, t in rows:
        a[idx[s], idx[t]] = 1.0
    hub = np.ones(len(vs))
    for _ in range(5000):
        auth = a.T @ hub
        hub = a @ auth
        auth /= np.linalg.norm(auth)
        hub /= np.linalg.norm(hub)
    got = {r.page_id: (r.hub, r.authority) for r in A.hits(e, part_rows=part_rows).collect()}
    for v in vs:
        for g, w in zip(got[v], (hub[idx[v]], auth[idx[v]])):
            if w < 1e-3:
                assert abs(g - w) < 1e-9
            else:
                assert g == pytest.approx(w, rel=1e-6)


def _components(rows):
    parent = {v: v for v in _verts(rows)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_weakly_connected(graph):
    e, rows = graph
    got = {r.page_id: r.component for r in A.weakly_connected_components(e).collect()}
    assert got == _components(rows)


def test_weakly_connected_hand_made(spark):
    # a 300-page chain in shuffled id order, a hub with 40 spokes, a page
    # with only a self-link, page id -1, and a 2-cycle
    chain = list(range(1000, 1300))
    rng = np.random.default_rng(7)
    rng.shuffle(chain)
    rows = [(chain[i], chain[i + 1]) for i in range(len(chain) - 1)]
    rows += [(5000 + i, 5000) for i in range(1, 41)]
    rows += [(7, 7), (-1, 9), (9, -1), (20, 21), (21, 20), (20, 20)]
    e = spark.createDataFrame(rows, "page_id bigint, link_id bigint")
    got = {r.page_id: r.component for r in A.weakly_connected_components(e).collect()}
    assert got == _components(rows)
    assert got[7] == 7 and got[9] == -1 and got[chain[0]] == 1000


def _reach(rows, start, reverse=False):
    adj = defaultdict(list)
    for a, b in rows:
        if reverse:
            a, b = b, a
        adj[a].append(b)
    seen, todo = {start}, [start]
    while todo:
        x = todo.pop()
        for y in adj[x]:
            if y not in seen:
                seen.add(y)
                todo.append(y)
    return seen


def test_strongly_connected(graph):
    e, rows = graph
    got = {r.page_id: (r.component, r.size) for r in A.strongly_connected_components(e).collect()}
    vs = _verts(rows)
    fwd = {v: _reach(rows, v) for v in vs}
    for v in vs:
        comp = {w for w in fwd[v] if v in fwd[w]}
        assert got[v] == (min(comp), len(comp)), v


def test_link_distances(spark, tables, graph):
    e, rows = graph
    seeds = read_table(spark, tables, "topic_pages")
    got = {(r.topic, r.page_id): r.hops for r in A.link_distances(e, seeds).collect()}
    vs = set(_verts(rows))
    adj = defaultdict(list)
    for a, b in rows:
        adj[a].append(b)
    want = {}
    by_topic = defaultdict(set)
    for r in seeds.collect():
        if r.page_id in vs:
            by_topic[r.topic].add(r.page_id)
    for topic, start in by_topic.items():
        dist = {v: 0 for v in start}
        frontier = list(start)
        while frontier:
            nxt = []
            for x in frontier:
                for y in adj[x]:
                    if y not in dist:
                        dist[y] = dist[x] + 1
                        nxt.append(y)
            frontier = nxt
        for v, h in dist.items():
            want[(topic, v)] = h
    assert got == want


def _undirected(rows):
    nb = defaultdict(set)
    for a, b in rows:
        if a != b:
            nb[a].add(b)
            nb[b].add(a)
    return nb


@pytest.mark.parametrize("part_rows", [1_000_000, 5])
def test_label_propagation(graph, part_rows):
    e, rows = graph
    nb = _undirected(rows)
    label = {v: v for v in _verts(rows)}
    for _ in range(10):
        new = {}
        for v in label:
            if not nb[v]:
                new[v] = label[v]
                continue
            cnt = defaultdict(int)
            for u in nb[v]:
                cnt[label[u]] += 1
            best = max(cnt.values())
            new[v] = min(lab for lab, c in cnt.items() if c == best)
        label = new
    got = {r.page_id: r.community for r in A.label_propagation(e, part_rows=part_rows).collect()}
    assert got == label


@pytest.mark.parametrize("part_rows", [1_000_000, 5])
def test_k_core(graph, part_rows):
    e, rows = graph
    nb = _undirected(rows)
    vs = _verts(rows)
    deg = {v: len(nb[v]) for v in vs}
    core, alive = {}, set(vs)
    k = 0
    while alive:
        low = [v for v in alive if deg[v] <= k]
        if not low:
            k += 1
            continue
        for v in low:
            core[v] = k
            alive.discard(v)
            for u in nb[v]:
                if u in alive:
                    deg[u] -= 1
    got = {r.page_id: r.core for r in A.k_core_numbers(e, part_rows=part_rows).collect()}
    assert got == core


def test_triangles(graph):
    e, rows = graph
    nb = _undirected(rows)
    want = {}
    for v in _verts(rows):
        ns = sorted(nb[v])
        want[v] = (sum(1 for i, a in enumerate(ns) for b in ns[i + 1:] if b in nb[a]), len(ns))
    got = {r.page_id: (r.triangles, r.degree) for r in A.triangle_counts(e).collect()}
    assert got == want
    assert sum(t for t, _ in got.values()) % 3 == 0
