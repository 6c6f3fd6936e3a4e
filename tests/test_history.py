"""Links over time against plain walks through the revisions."""

from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.operators.revisions import distinct_revisions, linked_from_records, revision_links
from linkrank.plans import feed
from linkrank.plans.common import linked
from linkrank.sources.tables import read_table


def plain_history(revisions):
    """Rows of link_history from (page_id, rev_ts, rev_id, links), sorted."""
    rows = set()
    for page, group in groupby(revisions, key=lambda r: r[0]):
        group, open_runs = list(group), {}
        for n, (_, ts, rev, links) in enumerate(group):
            for link in set(open_runs) - set(links):
                first, since, at = open_runs.pop(link)
                rows.add((page, link, first, since, rev, ts, n - at))
            for link in set(links) - set(open_runs):
                open_runs[link] = (rev, ts, n)
        rows |= {(page, link, first, since, None, None, len(group) - at) for link, (first, since, at) in open_runs.items()}
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_plain_walk(spark, data_dir, tables):
    revs = distinct_revisions(read_table(spark, f"{data_dir}/{tables}", "page_revisions"))
    article = (F.col("ns") == 0) & F.col("text").isNotNull() & T.is_clean_title(T.trim_low(T.fold_spaces(F.col("title"))))
    links = F.when(article, revision_links(F.col("text"))).otherwise(F.array().cast("array<string>"))
    want = plain_history(sorted(tuple(r) for r in revs.select("page_id", "rev_ts", "rev_id", links).collect()))
    got = feed.link_history(spark, f"{data_dir}/{tables}").collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_a_link_put_back_starts_a_new_run(spark):
    texts = ["[[A]] [[B]]", "[[A]]", "[[A]] [[B]] [[B]]", None, "[[A]]"]
    rows = [(i, 1, 0, "Page", i * 3600.0 * 30, text) for i, text in enumerate(texts)]
    revs = spark.createDataFrame(rows, "rev_id bigint, page_id bigint, ns int, title string, at double, text string")
    got = feed.H.link_history(revs.withColumn("rev_ts", F.timestamp_seconds("at")))
    assert sorted((r.outlink, r.from_rev, r.to_rev, r.revisions) for r in got.collect()) == [
        ("A", 0, 3, 3), ("A", 4, None, 1), ("B", 0, 1, 1), ("B", 2, 3, 1)]


def plain_links_at_edits(dump, revisions, edits):
    """Rows of links_at_edits by walking through all edits, with every page's records at hand.

    ``dump`` and ``revisions`` map a page or revision to its linked records (title, outlinks)."""
    wiki, rows = defaultdict(list, dump), set()
    for rev, page in edits:
        holders = defaultdict(set)
        for other, records in wiki.items():
            for title, _ in records:
                holders[title].add(other)
        for link in {link for _, links in wiki[page] for link in links if link}:
            rows.add((rev, page, link, tuple(sorted(holders[link]))))
        wiki[page] = revisions.get(rev, [])
    return rows


def linked_records(pages):
    found = defaultdict(list)
    for page in pages.collect():
        found[page.page_id].append((page.title, page.outlinks))
    return found


def as_pages(revs):
    """Article revisions as page records that are named by their revision."""
    return (revs.where("ns = 0 AND text IS NOT NULL")
            .select(F.col("rev_id").alias("page_id"), "ns", T.trim_low(T.fold_spaces(F.col("title"))).alias("title"),
                    T.fold_spaces(F.col("text")).alias("text")))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_at_edit_time_equal_plain_walk(spark, data_dir, tables):
    revs = distinct_revisions(read_table(spark, f"{data_dir}/{tables}", "page_revisions"))
    edits = [(r.rev_id, r.page_id) for r in revs.select("rev_id", "page_id", "rev_ts").orderBy("rev_ts", "rev_id").collect()]
    want = plain_links_at_edits(linked_records(linked(spark, f"{data_dir}/{tables}")),
                                linked_records(linked_from_records(as_pages(revs))), edits)
    got = feed.links_at_edit_time(spark, f"{data_dir}/{tables}").collect()
    assert len(got) == len(want) > 100
    assert {(r.rev_id, r.page_id, r.outlink, tuple(r.link_ids)) for r in got} == want


def test_a_title_changes_hands_between_edits(spark):
    """Page 1 links to B all along; page 2 loses that title to page 3, and edits at one moment go by rev_id."""
    dump = spark.createDataFrame([(1, "A", ["B", "", "B"]), (2, "B", ["A"])], "page_id bigint, title string, outlinks array<string>")
    rows = [(1, 1, "A", 0, "[[B]]"), (2, 2, "C", 5, "[[A]]"), (3, 1, "A", 5, "[[B]]"), (4, 3, "B", 9000, "[[A]]"),
            (5, 1, "A", 9000, None), (6, 1, "A", 9001, "[[B]]"), (7, 3, "B", 9001, "no links")]
    revs = spark.createDataFrame(rows, "rev_id bigint, page_id bigint, title string, at bigint, text string")
    got = feed.H.links_at_edits(revs.select("*", F.lit(0).alias("ns"), F.timestamp_seconds("at").alias("rev_ts")), dump)
    assert sorted((r.rev_id, r.outlink, r.link_ids) for r in got.collect()) == [
        (1, "B", [2]), (2, "A", [1]), (3, "B", []), (5, "B", [3]), (7, "A", [1])]
