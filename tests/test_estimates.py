"""Estimates against exact counts and against the ranks that they stand for."""

import os
from collections import Counter

import pytest

from linkrank.operators import approx
from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators.rank import PageRankLoop
from linkrank.plans import estimates
from linkrank.plans.common import edges, linked
from tests.wiki_samples import TWELVE, page


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def linked_pages(spark, lines):
    return X.linked_pages(X.read_page_lines(spark.createDataFrame([(line,) for line in lines], "html string")))


def test_distinct_targets(spark, tables):
    pages = linked(spark, tables).collect()
    texts = {text for p in pages for text in p.outlinks if text}
    got = estimates.approx_distinct_link_targets(spark, tables).first()
    assert got.targets == pytest.approx(len(texts), rel=0.02)
    assert got.resolved_targets == pytest.approx(len(texts & {p.title for p in pages}), rel=0.02)


def test_most_used_targets(spark, tables):
    counts = Counter(text for p in linked(spark, tables).collect() for text in p.outlinks if text)
    got = {r.outlink: r.mentions for r in estimates.heavy_hitter_link_targets(spark, tables).collect()}
    allowed = 0.001 * counts.total()
    hundredth = counts.most_common(100)[-1][1]
    assert len(got) == 100 and all(abs(n - counts[text]) <= allowed for text, n in got.items())
    assert {text for text, n in counts.items() if n > hundredth + 2 * allowed} <= set(got)


def test_backlink_quantiles(spark, tables):
    degrees = sorted(Counter(r.link_id for r in edges(spark, tables).collect()).values())
    got = {r.q: r.in_links for r in estimates.approx_indegree_quantiles(spark, tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, value in got.items():
        place = q * len(degrees)
        assert degrees[max(int(place) - 2, 0)] <= value <= degrees[min(int(place) + 1, len(degrees) - 1)]


def test_no_pages(spark):
    nothing = linked_pages(spark, [page("A", 0, 1, "no links")])
    assert tuple(approx.approx_distinct_link_targets(nothing).first()) == (0.0, 0.0)
    assert approx.heavy_hitter_link_targets(G.explode_outlinks(nothing)).collect() == []
    assert approx.random_walk_ranks(G.build_graph(nothing)).collect() == []


@pytest.mark.parametrize("steps", [1, 2, 20])
def test_walks_find_the_ranks_of_the_steps(spark, steps):
    """Orphan loses its rank in the first step and Chain in the second."""
    state = G.build_graph(linked_pages(spark, TWELVE)).persist()
    loop = PageRankLoop(state)
    want = {r.page_id: r.pagerank for r in loop.run(steps).collect()}
    loop.release()
    got = {r.page_id: r.pagerank for r in approx.random_walk_ranks(state, walks_per_page=20_000, steps=steps).collect()}
    assert set(got) == set(want)
    for page_id, rank in want.items():
        assert (got[page_id] is None) if rank is None else got[page_id] == pytest.approx(rank, rel=0.03)


def test_walks_are_not_broadcast(spark, monkeypatch):
    """The graph doesn't pass through the driver, however small its files are."""
    plans, keep = [], approx.Scratch.keep

    def kept(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df)
    state = spark.createDataFrame([(1, [2], 0.5), (2, [1, 2], 0.5)], "page_id bigint, links array<bigint>, pagerank double")
    monkeypatch.setattr(approx.Scratch, "keep", kept)
    approx.random_walk_ranks(state, steps=3).collect()
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
