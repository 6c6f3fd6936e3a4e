"""Candidates and scores of missing links against a plain search."""

import random

from linkrank.operators import learn
from linkrank.operators.similarity import related_pages


def test_missing_links_between_related_pages_are_scored(spark, monkeypatch):
    """Two groups of pages with links inside, and a hub that all pages link to."""
    monkeypatch.setattr(learn, "RELATED", 25)
    rng = random.Random(3)
    links = {(a, b) for a in range(1, 41) for b in range(1, 41) if a != b and rng.random() < (0.4 if a % 2 == b % 2 else 0.03)}
    links |= {(a, 0) for a in range(1, 41)} | {(50, 51)}
    edges = spark.createDataFrame(sorted(links), "page_id bigint, link_id bigint")
    related = {(r.page_id, r.related_id) for r in related_pages(edges, 25).collect()}
    scores, auc = learn.link_prediction(edges, learn.page_embeddings(edges))
    got = {(r.page_id, r.link_id): r.score for r in scores.collect()}
    assert set(got) == (related | {(b, a) for a, b in related | links}) - links

    def mean(same):
        found = [s for (a, b), s in got.items() if 0 < min(a, b) and max(a, b) < 50 and (a % 2 == b % 2) == same]
        return sum(found) / len(found)
    assert mean(True) > mean(False) and auc > 0.6


def test_vectors_travel_whole(spark, monkeypatch):
    """No step of the embeddings handles more rows than there are linked pairs of pages."""
    kept, keep = [], learn.Scratch.keep

    def counted(self, df):
        kept.append(keep(self, df))
        return kept[-1]
    monkeypatch.setattr(learn.Scratch, "keep", counted)
    edges = spark.createDataFrame([(a, a + 1) for a in range(50)] + [(99, 99)], "page_id bigint, link_id bigint")
    vectors = {r.page_id: r.embedding for r in learn.page_embeddings(edges).collect()}
    assert set(vectors) == {*range(51), 99} and all(abs(sum(x * x for x in v) - 1) < 1e-9 for v in vectors.values())
    assert max(df.count() for df in kept) <= 100
