"""Stored ranking states: written, read back and taken up again."""

import os

import pytest
from pyspark.errors import AnalysisException

from linkrank.operators.rank import SnapshotStore
from linkrank.plans import ranking
from linkrank.sources import state_text


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def ranks(state):
    return sorted(((r.page_id, r.links, r.pagerank) for r in state.collect()), key=repr)


def same(got, want):
    assert len(got) == len(want) > 0
    for (page_id, links, rank), (other_id, other_links, other) in zip(got, want, strict=True):
        assert (page_id, links) == (other_id, other_links)
        assert rank == (other if other is None else pytest.approx(other, rel=1e-7))


def test_written_state_reads_back(spark, tables, out_dir):
    lines = ranking.write_rank_state(spark, tables, f"{out_dir}/run")
    same(ranks(state_text.parse_rank_state(lines)), ranks(ranking.stored_state(spark, tables)))
    with pytest.raises(AnalysisException, match="already exists"):
        ranking.write_rank_state(spark, tables, f"{out_dir}/run")


def test_resumed_run_equals_an_unbroken_one(spark, tables, out_dir):
    resumed = ranks(ranking.resume_pagerank_from_snapshot(spark, tables, f"{out_dir}/run"))
    assert SnapshotStore(spark, f"{out_dir}/run/snapshots").steps() == list(range(13, 21))
    same(resumed, ranks(ranking.run_steps(ranking.stored_state(spark, tables), f"{out_dir}/unbroken", 8)))
    same(ranks(ranking.resume_pagerank_from_snapshot(spark, tables, f"{out_dir}/run")), resumed)


def test_report_is_one_file_in_order(spark, tables, out_dir):
    lines = [r.line for r in ranking.write_report(spark, tables, f"{out_dir}/run").orderBy("line_no").collect()]
    parts = [name for name in os.listdir(f"{out_dir}/run/report") if name.startswith("part-")]
    assert len(parts) == 1
    with open(f"{out_dir}/run/report/{parts[0]}", encoding="utf-8") as file:
        assert file.read().split("\n")[:-1] == lines
    want = sorted(ranking.attach_titles(spark, tables).collect(), key=lambda r: (r.position, r.title))
    assert [line.rsplit("\t", 1)[0] for line in lines] == [r.title for r in want]
