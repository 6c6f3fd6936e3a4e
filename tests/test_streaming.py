"""Streaming jobs across a restart: the input folder first holds half of a
table, the job runs, the other half lands as a new file, and the job runs
again with the same run folder.  The final result must equal the batch
result over the whole table, so nothing is lost or counted twice."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators import revisions as V
from linkrank.plans import feed
from linkrank.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(src, name, folder, seed=3):
    """Write a seeded shuffle of table ``name`` as two files; return a
    function that lands the second one."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    half = table.num_rows // 2
    os.mkdir(os.path.join(folder, f"{name}.parquet"))
    # a neighbour whose name starts alike is another table
    pq.write_table(table.take(order[:3]), os.path.join(folder, f"{name}_old.parquet"))
    pq.write_table(table.take(order[:half]), os.path.join(folder, f"{name}.parquet", "part-1.parquet"))

    def land_rest():
        pq.write_table(table.take(order[half:]), os.path.join(folder, f"{name}.parquet", "part-2.parquet"))
    return land_rest


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def _twice(spark, job, source, name):
    folder = tempfile.mkdtemp(prefix="linkrank-stream-in-")
    run_dir = os.path.join(tempfile.mkdtemp(prefix="linkrank-stream-run-"), "run")
    land_rest = _split(source, name, folder)
    first = job(spark, folder, run_dir=run_dir).count()
    land_rest()
    return first, job(spark, folder, run_dir=run_dir)


def test_dedupe_survives_restart(spark, source):
    first, got = _twice(spark, feed.dedupe_revision_deliveries, source, "page_revisions")
    want = V.distinct_revisions(read_table(spark, source, "page_revisions"))
    assert 0 < first < got.count()
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_hourly_counts_survive_restart(spark, source):
    _, got = _twice(spark, feed.edits_per_page_hourly, source, "page_revisions")
    want = V.edits_per_page_hourly(V.distinct_revisions(read_table(spark, source, "page_revisions")))
    assert _rows(got) == _rows(want)


def test_current_pages_survive_restart(spark, source):
    _, got = _twice(spark, feed.ingest_revision_stream, source, "page_revisions")
    rows = read_table(spark, source, "page_revisions")
    cols = ["rev_id", "ns", "title", "rev_ts", "editor", "minor", "text"]
    order = ["rev_ts", "rev_id", "ns", "title", "editor", "minor", "text"]
    want = (rows.groupBy("page_id")
            .agg(F.max(F.struct(*order)).alias("r"), F.countDistinct("rev_id").alias("edits"))
            .select("page_id", *[F.col("r").getField(c).alias(c) for c in cols], "edits"))
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_editor_estimates_survive_restart(spark, source):
    _, got = _twice(spark, feed.approx_distinct_editors_per_page, source, "page_revisions")
    exact = (read_table(spark, source, "page_revisions").groupBy("page_id")
             .agg(F.countDistinct("editor").alias("n")))
    want = {r.page_id: r.n for r in exact.collect()}
    est = {r.page_id: r.editors for r in got.collect()}
    assert est.keys() == want.keys()
    for page, n in want.items():
        assert abs(est[page] - n) <= max(1.0, 0.05 * n)


def test_linked_pages_survive_restart(spark, source):
    first, got = _twice(spark, feed.stream_linked_pages, source, "wiki_pages")
    want = X.linked_pages(X.read_page_lines(read_table(spark, source, "wiki_pages")))
    assert 0 < first < got.count()
    assert _rows(got) == _rows(want)


def test_mention_counts_survive_restart(spark, source):
    _, got = _twice(spark, feed.stream_link_mention_counts, source, "wiki_pages")
    linked = X.linked_pages(X.read_page_lines(read_table(spark, source, "wiki_pages")))
    mentions = G.explode_outlinks(linked)
    titles = set(r.title for r in G.title_dictionary(linked).collect())
    counts = mentions.groupBy("outlink").agg(F.count(F.lit(1)).alias("mentions"),
                                             F.countDistinct("page_id").alias("pages"))
    want = sorted(((r.outlink, r.mentions, r.pages, r.outlink in titles) for r in counts.collect()), key=repr)
    assert _rows(got) == want


def test_upsert_table_compaction(spark):
    from linkrank.operators.rank import list_dir
    from linkrank.streaming.sinks import UpsertTable

    folder = os.path.join(tempfile.mkdtemp(prefix="linkrank-upsert-"), "t")
    table = UpsertTable(spark, folder, spark.createDataFrame([], "k bigint, v string").schema, ["k"],
                        compact_every=2)
    want = {}
    for b in range(5):
        rows = [(k, f"b{b}k{k}") for k in range(b, b + 3)]
        want.update(dict(rows))
        table.write(spark.createDataFrame(rows, "k bigint, v string"), b)
    table.write(spark.createDataFrame([(0, "replayed")], "k bigint, v string"), 1)
    names = list_dir(spark, folder)
    assert sorted(n for n in names if n.startswith("snapshot_")) == ["snapshot_000000000001",
                                                                   "snapshot_000000000003"]
    assert {r.k: r.v for r in table.read().collect()} == want


def test_reverts_survive_restart(spark, source, tmp_path):
    """The tables' edits never restore a text, so the texts here are made up: three a page."""
    table = pq.read_table(os.path.join(source, "page_revisions.parquet"))
    texts = [None if text is None else f"text {rev_id * 7 % 11 % 3}" for rev_id, text in
             zip(table["rev_id"].to_pylist(), table["text"].to_pylist(), strict=True)]
    pq.write_table(table.set_column(table.schema.get_field_index("text"), "text", [texts]), tmp_path / "page_revisions.parquet")
    want, pages = [], {}
    for r in sorted(V.distinct_revisions(read_table(spark, str(tmp_path), "page_revisions")).where("text IS NOT NULL").collect(),
                    key=lambda r: (r.rev_ts, r.rev_id)):
        before = pages.setdefault(r.page_id, [])
        places = [i for i, (_, text) in enumerate(before) if text == r.text]
        if places and places[-1] < len(before) - 1:
            want.append((r.page_id, r.rev_id, before[places[-1]][0], len(before) - 1 - places[-1]))
        before.append((r.rev_id, r.text))
    first, got = _twice(spark, feed.identity_reverts, str(tmp_path), "page_revisions")
    assert 0 < first and _rows(got) == sorted(want, key=repr)
