"""Regions and closeness of a link graph against a breadth-first search from every page."""

import random
from pathlib import Path

import pytest

from linkrank.operators.algorithms import strongly_connected_components
from linkrank.operators.reach import bow_tie_regions, closeness_centrality
from linkrank.session import shared_dir


def distances(edges):
    """page -> {page reached: number of links}."""
    after = {}
    for u, v in edges:
        after.setdefault(u, set()).add(v)
        after.setdefault(v, set())
    found = {}
    for start in after:
        seen, ring, step = {start: 0}, [start], 0
        while ring:
            step += 1
            ring = list({v for u in ring for v in after[u]} - set(seen))
            seen |= dict.fromkeys(ring, step)
        found[start] = seen
    return found


def plain_regions(edges):
    reach = distances(edges)
    parts = {v: frozenset(u for u in reach[v] if v in reach[u]) for v in reach}
    core = min(parts.values(), key=lambda part: (-len(part), min(part)))
    into = {v for v in reach if set(reach[v]) & core} - core
    out = {v for u in core for v in reach[u]} - core
    from_in = {v for u in into for v in reach[u]}

    def region(v):
        ways = (v in from_in) + bool(set(reach[v]) & out)
        return ("core" if v in core else "in" if v in into else "out" if v in out
                else ("other", "tendril", "tube")[ways])
    return {v: region(v) for v in reach}


def graph(spark, edges):
    return spark.createDataFrame(sorted(edges), "page_id bigint, link_id bigint")


SHAPES = [(1, 2), (2, 3), (3, 1), (9, 1), (3, 4), (9, 5), (5, 4), (9, 6), (7, 4), (8, 8), (10, 6)]


@pytest.mark.parametrize("seed", [None, 1])
def test_regions(spark, seed):
    edges = SHAPES
    if seed:
        pick = random.Random(seed)
        edges = {(pick.randrange(150), pick.randrange(150)) for _ in range(170)}
    want = plain_regions(edges)
    assert len(set(want.values())) >= 5
    assert {r.page_id: r.region for r in bow_tie_regions(graph(spark, edges)).collect()} == want


def test_pages_before_the_core_take_no_searches_of_their_own(spark):
    edges = [(n, 100) for n in range(1, 9)] + [(100, 101), (101, 102), (102, 100), (102, 200)]
    spark.sparkContext.setJobGroup("components", "components of a small graph")
    try:
        got = {r.page_id: (r.component, r.size) for r in strongly_connected_components(graph(spark, edges)).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {n: (n, 1) for n in [*range(1, 9), 200]} | {n: (100, 3) for n in (100, 101, 102)}
    assert jobs < 100


def test_closeness(spark):
    pick = random.Random(3)
    edges = {(pick.randrange(600), pick.randrange(600)) for _ in range(1000)} | {(i, i + 1) for i in range(1000, 1012)} | {(2000, 2000)}
    reach = distances(edges)
    got = {r.page_id: r for r in closeness_centrality(graph(spark, edges)).collect()}
    assert set(got) == set(reach)
    for page in reach:
        steps = [found[page] for start, found in reach.items() if page in found and start != page]
        assert got[page].reached_from == pytest.approx(len(steps), rel=0.1, abs=0.5)
        assert got[page].closeness == pytest.approx(sum(1 / n for n in steps), rel=0.1, abs=0.5)


def sums(edges):
    """page -> (number of other pages that lead to it, sum of 1 / distance)."""
    reach = distances(edges)
    steps = {page: [found[page] for start, found in reach.items() if page in found and start != page] for page in reach}
    return {page: (len(found), sum(1 / n for n in found)) for page, found in steps.items()}


def test_closeness_keeps_little_of_a_page(spark):
    pick = random.Random(5)
    edges = {(pick.randrange(1500), pick.randrange(1500)) for _ in range(6000)}
    runs = Path(shared_dir(spark), "linkrank-runs")
    before = set(runs.glob("*"))
    got = {r.page_id: (r.reached_from, r.closeness) for r in closeness_centrality(graph(spark, edges)).collect()}
    want = sums(edges)
    assert got.keys() == want.keys()
    assert all(got[page] == pytest.approx(want[page]) for page in want)
    stored = [file.stat().st_size for run in set(runs.glob("*")) - before for file in run.rglob("*.parquet")]
    assert 0 < sum(stored) < 2000 * len(want)


def test_closeness_from_a_share_of_the_pages(spark):
    pick = random.Random(7)
    core = {(pick.randrange(1000), pick.randrange(1000)) for _ in range(5000)}
    middle = {(2000 + pick.randrange(200), 2000 + pick.randrange(200)) for _ in range(1000)}
    edges = core | middle | {(2000, 1)} | {(i, i + 1) for i in range(3000, 3012)} | {(4000, 4000), (4001, 1)}
    got = {r.page_id: (r.reached_from, r.closeness) for r in closeness_centrality(graph(spark, edges), starts=256).collect()}
    want = sums(edges)
    assert got.keys() == want.keys()
    for page, (reached, closeness) in want.items():
        near = {"rel": 1e-9} if reached < 50 else {"rel": 0.3}
        assert got[page] == (pytest.approx(reached, **near), pytest.approx(closeness, **near))


def test_no_links(spark):
    nothing = spark.createDataFrame([], "page_id bigint, link_id bigint")
    assert bow_tie_regions(nothing).collect() == [] and closeness_centrality(nothing).collect() == []
