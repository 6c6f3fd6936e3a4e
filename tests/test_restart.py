"""The ranking job stopped after each of its outputs, and started again."""

import os
import tempfile

import pytest

from linkrank.plans import linkgraph, ranking


@pytest.fixture(scope="module")
def report(spark, data_dir):
    return ranking.rank_wiki_end_to_end(spark, os.path.join(data_dir, "sf0.001")).collect()


@pytest.mark.parametrize("last", ["state", "id_title", "pagerank_3", "report_rows"])
def test_rerun_finishes_the_report(spark, data_dir, monkeypatch, report, last):
    from linkrank.operators import rank
    from linkrank.sources import state_text

    tables_dir = os.path.join(data_dir, "sf0.001")
    run_dir = os.path.join(tempfile.mkdtemp(prefix="linkrank-restart-"), "run")
    write = rank.write_complete

    def stopping(df, path, fmt="parquet"):
        write(df, path, fmt)
        if path.endswith(f"/{last}"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        for module in (rank, ranking, linkgraph, state_text):
            patch.setattr(module, "write_complete", stopping)
        with pytest.raises(KeyboardInterrupt):
            ranking.rank_wiki_end_to_end(spark, tables_dir, run_dir=run_dir)
    again = ranking.rank_wiki_end_to_end(spark, tables_dir, run_dir=run_dir).collect()
    assert sorted(again) == sorted(report)
    assert [f for f in os.listdir(f"{run_dir}/report") if f.startswith("part-")]
