"""Reports on the ranking of the twelve-page wiki against ranks computed in plain Python."""

import pytest

from linkrank.operators import report
from linkrank.plans import ranking
from linkrank.plans.common import seeded_state
from tests.wiki_samples import TWELVE


@pytest.fixture(scope="module")
def wiki(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("twelve"))
    spark.createDataFrame([(line,) for line in TWELVE], "html string").write.parquet(f"{folder}/wiki_pages.parquet")
    return folder


@pytest.fixture(scope="module")
def steps(spark, wiki):
    """The ranks after each step, and the links of every page."""
    state = seeded_state(spark, wiki).collect()
    links = {r.page_id: r.links for r in state}
    ranks = [{r.page_id: r.pagerank for r in state}]
    while len(ranks) < 60:
        last = ranks[-1]
        given = {v: [last[u] / len(links[u]) for u in links if v in links[u] and last[u] is not None] for v in links}
        ranks.append({v: 0.15 / len(links) + 0.85 * sum(parts) if parts else None for v, parts in given.items()})
    return ranks, links


def change(before, after):
    return sum(abs(after[v] - before[v]) for v in after if after[v] is not None and before[v] is not None)


def test_rank_mass_per_step(spark, wiki, steps):
    got = {r.step: r for r in ranking.rank_mass_per_step(spark, wiki).collect()}
    assert sorted(got) == list(range(21))
    for i, row in got.items():
        live = [x for x in steps[0][i].values() if x is not None]
        assert (row.vertices, row.null_ranks) == (5, 5 - len(live))
        assert (row.rank_sum, row.max_rank) == pytest.approx((sum(live), max(live)))
        assert row.l1_change is None if i == 0 else row.l1_change == pytest.approx(change(*steps[0][i - 1:i + 1]))


def test_ranks_until_converged(spark, wiki, steps):
    ranks = steps[0]
    last = next(i for i in range(1, 60) if change(ranks[i - 1], ranks[i]) < 1e-3)
    got = ranking.pagerank_until_converged(spark, wiki, tol=1e-3).collect()
    assert {r.steps for r in got} == {last}
    assert {r.page_id: r.pagerank for r in got} == pytest.approx(ranks[last])


def test_steps_until_converged_share_snapshots(spark, wiki, steps, out_dir):
    """Seven steps are stored in two jobs, each with all its steps' ranks."""
    got = ranking.pagerank_until_converged(spark, wiki, run_dir=out_dir, tol=0.0, max_steps=7).collect()
    assert {r.page_id: (r.pagerank, r.steps) for r in got} == {v: (x and pytest.approx(x), 7) for v, x in steps[0][7].items()}
    stored = [spark.read.parquet(f"{out_dir}/snapshots/steps_{a}_to_{b}").collect() for a, b in ((0, 5), (5, 7))]
    for first, rows in zip((0, 5), stored):
        for r in rows:
            for i, rank in enumerate(r[1:]):
                assert rank == pytest.approx(steps[0][first + i][r.page_id])


def test_top_pages_with_backlinks(spark, wiki):
    got = ranking.top_pages_with_backlinks(spark, wiki).collect()
    assert sorted((r.position, r.title, r.in_links, r.out_links) for r in got) == [
        (1, "Gamma", 3, 2), (2, "Alpha", 3, 3), (3, "Beta", 1, 1), (4, "Orphan", 1, 2), (5, "Chain", 1, 1)]


def test_sources_of_top_ranks(spark, wiki, steps):
    ranks, links = steps
    got = ranking.explain_top_ranks(spark, wiki).collect()
    for page, rank in ranks[20].items():
        mine = {r.source_id: r for r in got if r.page_id == page}
        given = {u: ranks[19][u] / len(links[u]) for u in links if page in links[u] and ranks[19][u] is not None}
        assert {u: r.contribution for u, r in mine.items()} == pytest.approx(given)
        for r in mine.values():
            assert r.source_position == 1 + sum(x > given[r.source_id] * (1 + 1e-8) for x in given.values())
        if mine:
            assert sum(r.share for r in mine.values()) == pytest.approx(1)
            assert rank == pytest.approx(0.15 / 5 + 0.85 * sum(given.values()))


def test_category_top_pages(spark):
    """Page 2 has two titles, page 4 no rank, and pages 1 and 3 nearly the same one."""
    links = [(1, "A", ["Category:Rivers", "category: Rivers |x", "Rivers"]), (2, "B", ["CATEGORY:Rivers"]), (2, "B2", []),
             (3, "C", [" Category:Rivers", "Category:", "Category: |Rivers", ":Category:Lakes"]), (4, "D", ["Category:rivers", "Category:Rivers"])]
    ranks = spark.createDataFrame([(3, 0.1 + 1e-13), (1, 0.1), (2, 0.2)], "page_id bigint, pagerank double")
    articles = spark.createDataFrame(links, "page_id bigint, title string, raw_links array<string>")
    got = report.category_top_pages(articles, ranks, 3).collect()
    assert sorted((r.category, r.position, r.page_id, r.title, r.pages) for r in got) == [
        ("Rivers", 1, 2, "B", 4), ("Rivers", 1, 2, "B2", 4), ("Rivers", 2, 1, "A", 4), ("Rivers", 3, 3, "C", 4), ("rivers", 1, 4, "D", 1)]
