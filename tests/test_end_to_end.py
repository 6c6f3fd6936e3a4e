"""The whole ranking job against a plain-Python model of every stage, on
whole dumps: extraction, dictionary, link resolution, pruning, seeds,
twenty damped steps with SQL NULL semantics, and the titled top 300."""

import math
import os
from collections import defaultdict

import pytest

from linkrank.plans import ranking
from linkrank.sources.tables import read_table
from tests.test_extraction import model_page_info

D = 0.85


def model_report(lines, steps=20, k=300):
    linked = [m for m in map(model_page_info, lines) if m is not None and m[3] != 0]
    n0 = len(linked)
    by_title = defaultdict(list)
    for pid, title, _, _ in linked:
        by_title[title].append(pid)
    edges = set()
    for pid, _, links, _ in linked:
        for text in links:
            if text != "":
                for target in by_title.get(text, []):
                    edges.add((pid, target))
    out = defaultdict(set)
    targets = set()
    for a, b in edges:
        out[a].add(b)
        targets.add(b)
    state = {v: sorted(out[v]) for v in out if v in targets}
    n = len(state)
    ranks = {v: 1.0 / n0 for v in state}
    for _ in range(steps):
        inbound = {}
        for v, links in state.items():
            r = ranks[v]
            if r is None:
                continue
            for t in links:
                inbound[t] = inbound.get(t, 0.0) + r / len(links)
        ranks = {v: (None if v not in inbound else (1 - D) / n + D * inbound[v]) for v in state}
    order = sorted(state, key=lambda v: (ranks[v] is None, -(ranks[v] or 0.0), v))[:k]
    titles = {(pid, title) for pid, title, _, _ in linked}
    names = defaultdict(list)
    for pid, title in titles:
        names[pid].append(title)
    return sorted(((t, ranks[v], pos) for pos, v in enumerate(order, 1) for t in names[v]),
                  key=lambda r: (r[2], r[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_end_to_end_matches_model(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    lines = [r.html for r in read_table(spark, tables_dir, "wiki_pages").collect()]
    want = model_report(lines)
    got = sorted(((r.title, r.pagerank, r.position) for r in
                  ranking.rank_wiki_end_to_end(spark, tables_dir).collect()), key=lambda r: (r[2], r[0]))
    assert len(got) == len(want)
    for (gt, gr, gp), (wt, wr, wp) in zip(got, want):
        assert (gt, gp) == (wt, wp)
        assert (gr is None) == (wr is None)
        if gr is not None:
            assert math.isclose(gr, wr, rel_tol=1e-9)


def test_text_dump_and_normalized_links(spark, data_dir, out_dir):
    """A text folder ranks like the table; piped links to a page count as plain ones do."""
    tables_dir = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, tables_dir, "wiki_pages").where("html IS NOT NULL")
    lines.repartition(3).write.text(f"{out_dir}/text")

    def names(report):
        return sorted((r.position, r.title) for r in report.collect())

    want = {title for _, title in names(ranking.rank_wiki_end_to_end(spark, tables_dir))}
    assert {title for _, title in names(ranking.rank_text_dump(spark, f"{out_dir}/text"))} == want
    piped = lines.selectExpr(r"regexp_replace(html, '\\[\\[([A-Za-z0-9 ]+)\\]\\]', '[[$1|label]]') AS html")
    piped.write.text(f"{out_dir}/piped")
    assert names(ranking.rank_text_dump(spark, f"{out_dir}/piped", normalize=True)) == names(
        ranking.rank_normalized_links(spark, tables_dir))
