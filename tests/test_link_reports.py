"""Reports on the link graph of the twelve-page wiki, with rows worked out by hand."""

import pytest

from linkrank.plans import estimates, extraction, linkgraph
from tests.wiki_samples import TWELVE, page


@pytest.fixture(scope="module")
def wiki(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("twelve"))
    lines = [*TWELVE, TWELVE[0], TWELVE[0], "", "", None, None]
    spark.createDataFrame([(line,) for line in lines], "html string").write.parquet(f"{folder}/wiki_pages.parquet")
    return folder


def rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_repeated_lines(spark, wiki):
    assert rows(extraction.duplicate_page_lines(spark, wiki)) == [(TWELVE[0], 3)]


def test_pages_without_links_in_or_out(spark, wiki):
    assert {r.page_id for r in linkgraph.orphan_articles(spark, wiki).collect()} == {4, 12}
    dead_ends = {(r.page_id, r.title, r.has_links) for r in linkgraph.dead_end_articles(spark, wiki).collect()}
    assert dead_ends == {(7, "Sink", True), (8, "Leaf", False), (9, "Moved", False), (12, "Blank", True)}


def test_links_back_and_to_self(spark, wiki):
    assert rows(linkgraph.reciprocal_links(spark, wiki)) == [(1, 3)]
    assert rows(linkgraph.self_links(spark, wiki)) == [(3, 1)]


def test_degrees(spark, wiki):
    assert rows(linkgraph.degree_histogram(spark, wiki)) == [
        ("in", 0, 1), ("in", 1, 4), ("in", 3, 2), ("out", 0, 1), ("out", 1, 3), ("out", 2, 2), ("out", 3, 1)]
    top = linkgraph.most_linked_pages(spark, wiki, k=3).orderBy("position").collect()
    assert [(r.page_id, r.title, r.in_links) for r in top] == [(1, "Alpha", 3), (3, "Gamma", 3), (2, "Beta", 1)]


def test_links_that_only_a_redirect_resolves(spark, wiki):
    # Chain links to Alpha both directly and through Moved, so nothing is gained
    assert rows(linkgraph.links_through_redirects(spark, wiki)) == []
    missing = {r.outlink: (r.mentions, r.pages) for r in linkgraph.unresolved_link_targets(spark, wiki).collect()}
    assert {name: missing.get(name) for name in ("beta", "Leaf", "Moved", "Nowhere")} == dict.fromkeys(
        ("beta", "Leaf", "Moved", "Nowhere"), (1, 1))
    assert not {"Alpha", "Beta", "Gamma", "Sink", "Orphan", "Chain"} & set(missing)


def test_estimated_link_targets(spark, wiki):
    found = estimates.approx_distinct_link_targets(spark, wiki).first()
    assert found.resolved_targets == 6 and found.targets == 6 + linkgraph.unresolved_link_targets(spark, wiki).count()


def test_sizes_of_every_stage(spark, wiki):
    # Alpha stands in the dump three times, as a source of links and as their target
    assert rows(linkgraph.graph_summary_counts(spark, wiki)) == [(18, 14, 12, 10, 23, 25, 10, 1, 6, 6, 5)]


def test_forms_of_links(spark, wiki):
    found = {tuple(r) for r in extraction.link_form_counts(spark, wiki).collect()}
    assert {(1, 4, 4, 0, 0, 0, 0), (2, 3, 1, 1, 1, 0, 0), (9, 0, 0, 0, 0, 0, 0), (12, 1, 1, 0, 0, 0, 1)} <= found


def test_pages_by_namespace_and_redirects(spark, wiki):
    spark.createDataFrame([(0, "Main")], "ns int, name string").write.parquet(f"{wiki}/wiki_namespaces.parquet")
    assert rows(extraction.namespace_page_counts(spark, wiki)) == [(0, "Main", 13, 12), (1, None, 1, 0)]
    assert rows(extraction.redirect_targets(spark, wiki)) == [(9, "Moved", "Alpha")]


def test_lookup_tables_are_never_overwritten(spark, wiki, out_dir):
    sizes = [("id_title", 10), ("in_adjacency", 6), ("out_adjacency", 6), ("title_id", 10)]
    assert rows(linkgraph.export_lookup_tables(spark, wiki, f"{out_dir}/tables")) == sizes
    with pytest.raises(FileExistsError):
        linkgraph.export_lookup_tables(spark, wiki, f"{out_dir}/tables")


def test_titles_of_several_pages(spark, out_dir):
    lines = [page(title, 0, i, "[[Twin]]") for title, i in (("Twin", 5), ("Twin", 4), ("Twin", 4), ("twin", 6))]
    spark.createDataFrame([(line,) for line in lines], "html string").write.parquet(f"{out_dir}/wiki_pages.parquet")
    assert rows(linkgraph.title_collisions(spark, out_dir)) == [("Twin", [4, 5], 2)]
