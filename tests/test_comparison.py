"""Compared rankings against plain loops over the same edges."""

import os
from collections import defaultdict

import pytest

from linkrank.operators import graph as G
from linkrank.operators import revisions as V
from linkrank.plans import comparison, feed, linkgraph
from linkrank.plans.common import linked, page_fields
from tests.wiki_samples import page


def plain_places(edges, linked_pages):
    """page_id -> (position, rank) after twenty steps."""
    links = defaultdict(set)
    for source, target in edges:
        links[source].add(target)
    pages = set(links) & {target for _, target in edges}
    ranks = dict.fromkeys(pages, 1 / linked_pages)
    for _ in range(20):
        got = defaultdict(list)
        for source, rank in ranks.items():
            for target in links[source] if rank is not None else ():
                got[target].append(rank / len(links[source]))
        ranks = {p: 0.15 / len(pages) + 0.85 * sum(got[p]) if p in got else None for p in pages}
    order = sorted(pages, key=lambda p: (ranks[p] is None, -float(f"{ranks[p] or 0:.8e}"), p))
    return {p: (place, ranks[p]) for place, p in enumerate(order, 1)}


def close(rank):
    return rank if rank is None else pytest.approx(rank, rel=1e-9)


def pairs(edges):
    return {(r.page_id, r.link_id) for r in edges.collect()}


@pytest.fixture(scope="module")
def made_up_wiki(spark, tmp_path_factory):
    """Old Name redirects to Star, which most pages link to by its old name."""
    lines = [page("Star", 0, 1, "[[Fan 2]]"), page("Old Name", 0, 99, "#REDIRECT [[Star]]"), page("Rival", 0, 50, "[[Fan 2]]"),
             *[page(f"Fan {i}", 0, i, "[[Old Name]] [[Rival]] " + ("[[Star]]" if i == 2 else f"[[Fan {i - 1}]]")) for i in range(2, 9)]]
    folder = str(tmp_path_factory.mktemp("redirects"))
    spark.createDataFrame([(line,) for line in lines], "html string").write.parquet(f"{folder}/wiki_pages.parquet")
    return folder


@pytest.mark.parametrize("tables", ["made up", "sf0.01"])
def test_ranks_through_redirects(spark, data_dir, made_up_wiki, tables):
    folder = made_up_wiki if tables == "made up" else os.path.join(data_dir, tables)
    pages = linked(spark, folder).collect()
    plain, gained = pairs(linkgraph.distinct_edges(spark, folder)), pairs(linkgraph.links_through_redirects(spark, folder))
    if tables == "made up":
        assert gained == {(i, 1) for i in range(3, 9)}
    before, after = plain_places(plain, len(pages)), plain_places(plain | gained, len(pages))
    tops = {p for places in (before, after) for p, (place, _) in places.items() if place <= 300}
    want = {(p.page_id, p.title) for p in pages if p.page_id in tops}
    got = comparison.ranks_through_redirects(spark, folder).collect()
    assert len(got) == len(want) and {(r.page_id, r.title) for r in got} == want
    for r in got:
        (place, rank), (new_place, new_rank) = before.get(r.page_id, (None, None)), after.get(r.page_id, (None, None))
        assert (r.plain_position, r.redirect_position) == (place, new_place)
        assert r.plain_pagerank == close(rank) and r.redirect_pagerank == close(new_rank)


def test_ranks_after_feed_refresh(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    latest = V.latest_revisions(feed.revisions(spark, folder, V.REVISION_COLUMNS))
    old = linked(spark, folder)
    new = V.linked_from_records(V.refreshed_page_records(page_fields(spark, folder), latest))
    places = [plain_places(pairs(G.edges_from_linked(pages)), pages.count()) for pages in (old, new)]
    titles = [{(r.page_id, r.title) for r in pages.collect()} for pages in (old, new)]
    tops = [{p for p, (place, _) in ranking.items() if place <= 300} for ranking in places]
    want = {(p, title, change, places[0].get(p, (None,))[0], places[1].get(p, (None,))[0])
            for i, change in enumerate(("left", "entered")) for p, title in titles[i] if p in tops[i] - tops[1 - i]}
    got = comparison.ranks_after_feed_refresh(spark, folder).collect()
    assert want and {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    assert all(r.pagerank == close(places[r.change == "entered"][r.page_id][1]) for r in got)
