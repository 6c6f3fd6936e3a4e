"""Related pages against a plain comparison of all backlink sets."""

import random

import pytest

from linkrank.operators import similarity


def plain_related(links, k):
    back = {}
    for a, b in links:
        back.setdefault(b, set()).add(a)
    rows = set()
    for p in back:
        found = []
        for q in back:
            shared = len(back[p] & back[q])
            if p != q and shared:
                found.append((-shared / len(back[p] | back[q]), -shared, q))
        rows |= {(p, q, -shared, -score, i) for i, (score, shared, q) in enumerate(sorted(found)[:k], 1)}
    return rows


@pytest.mark.parametrize("per_part", [3, 1000])
def test_equals_plain_comparison(spark, monkeypatch, per_part):
    """A hub that every page links to, a page that links to every page, self-links and lone pages."""
    monkeypatch.setattr(similarity, "LINKS_PER_PART", per_part)
    rng = random.Random(5)
    links = {(rng.randrange(60), rng.randrange(60)) for _ in range(500)}
    links |= {(a, 0) for a in range(60)} | {(1, b) for b in range(60)} | {(70, 71), (72, 72)}
    edges = spark.createDataFrame(sorted(links), "page_id bigint, link_id bigint")
    for k in (1, 10):
        assert {tuple(r) for r in similarity.related_pages(edges, k).collect()} == plain_related(links, k)


def test_no_links(spark):
    assert similarity.related_pages(spark.createDataFrame([], "page_id bigint, link_id bigint")).count() == 0
