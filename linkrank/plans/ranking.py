"""Ranking jobs: stored-state parsing, damped steps, the twenty-step run
with snapshots and resume, and the titled reports.  Each takes
(spark, tables_dir)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators import rank as R
from linkrank.operators import report as T
from linkrank.operators import search as I
from linkrank.operators.iterative import fixed_plans
from linkrank.operators.rank import PageRankLoop, SnapshotStore, path_exists, write_complete
from linkrank.plans.common import linked, log, page_fields, page_lines
from linkrank.plans.linkgraph import write_graph
from linkrank.session import new_run_dir
from linkrank.sources import state_text as S
from linkrank.sources.tables import read_table

CONVERGENCE_L1 = 1e-10
MAX_STEPS = 200
STEPS_PER_SNAPSHOT = 5  # of a run until convergence


def _state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_state")


def _title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_lines")


def stored_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_rank_state(_state_lines(spark, tables_dir))


def stored_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_title_lines(_title_lines(spark, tables_dir))


def parse_rank_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed state rows; invalid lines go unchanged to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "parse_rank_state")
    write_complete(S.rank_state_rejects(_state_lines(spark, tables_dir)), f"{out_dir}/quarantine")
    return stored_state(spark, tables_dir)


def parse_title_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed dictionary rows; invalid lines go unchanged to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "parse_title_lines")
    write_complete(S.title_line_rejects(_title_lines(spark, tables_dir)), f"{out_dir}/quarantine")
    return stored_titles(spark, tables_dir)


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row's rank split over its links."""
    return R.rank_contributions(stored_state(spark, tables_dir))


def vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, the number of stored state rows."""
    return R.vertex_count(stored_state(spark, tables_dir))


def gather_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with the rank it receives."""
    st = stored_state(spark, tables_dir)
    return R.gather_contributions(st, R.rank_contributions(st))


def pagerank_step(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One damped update of the stored state, written to a new folder."""
    out_dir = out_dir or new_run_dir(spark, "pagerank_step")
    write_complete(R.pagerank_step(stored_state(spark, tables_dir)), f"{out_dir}/state")
    return spark.read.schema(S.STATE_SCHEMA).parquet(f"{out_dir}/state")


def run_steps(start: DataFrame, run_dir: str, total_steps: int = R.ITERATIONS,
              start_step: int = 0, damping: float = R.DAMPING) -> DataFrame:
    """Run (or finish) a ranking run stored in ``run_dir``.

    ``start`` is the state at ``start_step``.  Each step's ranks are stored as
    snapshot ``pagerank_<i>``; when snapshots exist the run continues after
    the last complete one and leaves complete ones untouched.  A failed step
    raises and keeps the earlier snapshots.  Returns the row-level state
    after ``total_steps``: the start rows' links joined with the last
    snapshot."""
    store = SnapshotStore(start.sparkSession, f"{run_dir}/snapshots")
    done = [s for s in store.steps() if start_step < s <= total_steps]
    last = done[-1] if done else start_step
    loop = PageRankLoop(start, damping=damping, store=store, start_step=last)
    try:
        ranks = store.load(last) if done else None
        if last < total_steps:
            log.info("ranking steps %d to %d", last + 1, total_steps)
            ranks = loop.run(total_steps - last, ranks=ranks)
        elif ranks is None:
            ranks = loop.run(0)
    finally:
        loop.release()
    return loop.state(ranks)


def iterate_pagerank(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Twenty damped steps from the stored state, each stored as a snapshot."""
    run_dir = run_dir or new_run_dir(spark, "iterate_pagerank")
    return run_steps(stored_state(spark, tables_dir), run_dir, R.ITERATIONS)


def resume_pagerank_from_snapshot(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                  snapshot_step: int = 12) -> DataFrame:
    """Finish a twenty-step run whose last complete snapshot is the stored
    state, taken after step ``snapshot_step``: writes snapshots 13 to 20."""
    run_dir = run_dir or new_run_dir(spark, "resume_pagerank")
    start_path = f"{run_dir}/start_{snapshot_step}"
    if not path_exists(spark, start_path):
        write_complete(stored_state(spark, tables_dir), start_path)
    start = spark.read.schema(S.STATE_SCHEMA).parquet(start_path)
    return run_steps(start, run_dir, R.ITERATIONS, start_step=snapshot_step)


def write_rank_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the parsed state as tab-separated text; return the lines read
    back from the written folder."""
    out_dir = out_dir or new_run_dir(spark, "write_rank_state")
    S.write_rank_state(stored_state(spark, tables_dir), f"{out_dir}/state_tsv")
    return S.read_lines(spark, f"{out_dir}/state_tsv")


def _seeded_run(spark: SparkSession, pages: DataFrame, run_dir: str) -> DataFrame:
    """Build (once) and return the stored seeded state of a run over linked ``pages``."""
    if not all(path_exists(spark, f"{run_dir}/{name}") for name in ("state", "id_title")):
        write_graph(pages, run_dir)
    return spark.read.schema(S.STATE_SCHEMA).parquet(f"{run_dir}/state")


def rank_mass_per_step(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Vertices, NULL ranks, rank sum, largest rank and L1 change at each of
    steps 0 to 20 from the seeded wiki graph."""
    run_dir = run_dir or new_run_dir(spark, "rank_mass_per_step")
    start = _seeded_run(spark, linked(spark, tables_dir), run_dir)
    store = SnapshotStore(spark, f"{run_dir}/snapshots")
    loop = PageRankLoop(start, store=store)
    try:
        loop.run(R.ITERATIONS)
        mult = loop.vertices
        rows = [R.step_stats(None, start.select("page_id", "pagerank", F.lit(1).alias("mult")), mult, 0)]
        prev = start.select("page_id", "pagerank", F.lit(1).alias("mult"))
        for i in range(1, R.ITERATIONS + 1):
            cur = store.load(i).join(mult, "page_id")
            rows.append(R.step_stats(prev, cur, mult, i))
            prev = cur
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        write_complete(out, f"{run_dir}/step_stats")
    finally:
        loop.release()
    return spark.read.parquet(f"{run_dir}/step_stats")


def pagerank_until_converged(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             tol: float = CONVERGENCE_L1, max_steps: int = MAX_STEPS) -> DataFrame:
    """The damped update from the seeded wiki graph until the L1 change of a
    step drops below ``tol`` (or ``max_steps``).

    The ranks of all steps stay in the run folder, STEPS_PER_SNAPSHOT steps to a
    snapshot."""
    run_dir = run_dir or new_run_dir(spark, "pagerank_until_converged")
    start = _seeded_run(spark, linked(spark, tables_dir), run_dir)
    loop = PageRankLoop(start)
    ranks, step, settled = start.select("page_id", "pagerank"), 0, False
    try:
        while step < max_steps and not settled:
            count = min(STEPS_PER_SNAPSHOT, max_steps - step)
            path = f"{run_dir}/snapshots/steps_{step}_to_{step + count}"
            with fixed_plans(spark):
                write_complete(loop.steps(ranks, count), path)
            seen = spark.read.parquet(path)
            changes = seen.agg(*[F.sum(F.abs(F.col(f"rank_{i + 1}") - F.col(f"rank_{i}"))) for i in range(count)]).first()
            small = [i for i, change in enumerate(changes, 1) if change is not None and change < tol]
            last, settled = (small[0], True) if small else (count, False)
            ranks, step = seen.select("page_id", F.col(f"rank_{last}").alias("pagerank")), step + last
    finally:
        loop.release()
    return ranks.select("page_id", "pagerank", F.lit(step).cast("int").alias("steps"))


def sorted_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows by rank, with their position."""
    return T.sorted_ranks(stored_state(spark, tables_dir))


def top_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 300 highest-ranked stored rows."""
    return T.top_ranks(stored_state(spark, tables_dir))


def distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (page_id, title) pairs of the stored dictionary."""
    return T.distinct_titles(stored_titles(spark, tables_dir))


def attach_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored top 300 with their titles."""
    return T.attach_titles(T.top_ranks(stored_state(spark, tables_dir)), stored_titles(spark, tables_dir))


def write_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the titled top pages as one text file; return its numbered lines."""
    out_dir = out_dir or new_run_dir(spark, "write_report")
    report = attach_titles(spark, tables_dir)
    return S.write_report(report, f"{out_dir}/report")


def report_top_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report the stored state's top 300 pages by title: writes the report
    file and quarantines unreadable state and dictionary lines."""
    out_dir = out_dir or new_run_dir(spark, "report_top_pages")
    write_complete(S.rank_state_rejects(_state_lines(spark, tables_dir)), f"{out_dir}/quarantine_state")
    write_complete(S.title_line_rejects(_title_lines(spark, tables_dir)), f"{out_dir}/quarantine_titles")
    report = T.attach_titles(T.top_ranks(stored_state(spark, tables_dir)), stored_titles(spark, tables_dir))
    write_complete(report, f"{out_dir}/report_rows")
    stored = spark.read.schema("title string, pagerank double, position bigint").parquet(
        f"{out_dir}/report_rows")
    S.write_report(stored, f"{out_dir}/report")
    return stored


def rank_linked_pages(pages: DataFrame, run_dir: str, digits: int | None = None) -> DataFrame:
    """Build the graph of linked ``pages``, run twenty steps with snapshots, and
    report the top 300 titles as one file.  Rerunning with the same
    ``run_dir`` resumes after the last complete output."""
    spark = pages.sparkSession
    start = _seeded_run(spark, pages, run_dir)
    final = run_steps(start, run_dir, R.ITERATIONS)
    titles = spark.read.schema("page_id bigint, title string").parquet(f"{run_dir}/id_title")
    report = T.attach_titles(T.top_ranks(final, digits=digits), titles)
    if not path_exists(spark, f"{run_dir}/report_rows"):
        write_complete(report, f"{run_dir}/report_rows")
    stored = spark.read.schema("title string, pagerank double, position bigint").parquet(
        f"{run_dir}/report_rows")
    if not path_exists(spark, f"{run_dir}/report"):
        S.write_report(stored, f"{run_dir}/report")
    return stored


def rank_wiki_end_to_end(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The top 300 titles of the dump table; see :func:`rank_linked_pages`."""
    return rank_linked_pages(linked(spark, tables_dir), run_dir or new_run_dir(spark, "rank_wiki"))


def rank_normalized_links(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The top 300 titles when piped and section links count as links to their page."""
    pages = X.linked_pages(page_lines(spark, tables_dir), normalize=True)
    return rank_linked_pages(pages, run_dir or new_run_dir(spark, "rank_normalized"), T.TIE_DIGITS)


def rank_text_dump(spark: SparkSession, dump_dir: str, run_dir: str | None = None,
                   normalize: bool = False) -> DataFrame:
    """The top 300 titles of a dump stored as a folder of text files, one page per line."""
    lines = S.read_lines(spark, dump_dir).withColumnRenamed("line", "html")
    return rank_linked_pages(X.linked_pages(X.read_page_lines(lines), normalize),
                             run_dir or new_run_dir(spark, "rank_text"), T.TIE_DIGITS)


def wiki_ranks(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Row-level state after twenty steps from the seeded wiki graph."""
    run_dir = run_dir or new_run_dir(spark, "wiki_ranks")
    return run_steps(_seeded_run(spark, linked(spark, tables_dir), run_dir), run_dir, R.ITERATIONS)


def top_pages_with_backlinks(spark: SparkSession, tables_dir: str, k: int = T.TOP_K) -> DataFrame:
    """The wiki's top 300 pages with titles and in- and out-link counts.

    Degrees are counted by aggregation, never by building backlink lists."""
    run_dir = new_run_dir(spark, "top_pages")
    top = T.top_ranks(wiki_ranks(spark, tables_dir, run_dir), k)
    titles = spark.read.schema("page_id bigint, title string").parquet(f"{run_dir}/id_title")
    write_complete(G.edges_from_linked(linked(spark, tables_dir)), f"{run_dir}/edges")
    e = spark.read.schema("page_id bigint, link_id bigint").parquet(f"{run_dir}/edges")
    top_ids = F.broadcast(top.select("page_id"))
    in_deg = (e.join(top_ids.withColumnRenamed("page_id", "link_id"), "link_id", "left_semi")
              .groupBy(F.col("link_id").alias("page_id")).agg(F.count(F.lit(1)).alias("in_links")))
    out_deg = (e.join(top_ids, "page_id", "left_semi")
               .groupBy("page_id").agg(F.count(F.lit(1)).alias("out_links")))
    titled = titles.join(F.broadcast(top), "page_id").select("page_id", "title", "pagerank", "position").distinct()
    return (titled.join(in_deg, "page_id", "left").join(out_deg, "page_id", "left")
            .select("title", "pagerank", "position",
                    F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
                    F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links")))


def rank_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions, dense positions, percentiles and deciles of stored ranks."""
    return T.rank_positions(stored_state(spark, tables_dir))


def cumulative_rank_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running share of the total stored rank, highest rank first."""
    return T.cumulative_rank_share(stored_state(spark, tables_dir))


def rank_snapshot_drift(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Pages that changed their position at each of twenty steps from the stored state."""
    run_dir = run_dir or new_run_dir(spark, "rank_drift")
    start = stored_state(spark, tables_dir)
    run_steps(start, run_dir)
    store = SnapshotStore(spark, f"{run_dir}/snapshots")
    states = start.select(F.lit(0).alias("step"), "page_id", "pagerank")
    for step in store.steps():
        states = states.unionByName(store.load(step).select(F.lit(step).alias("step"), "page_id", "pagerank"))
    return T.rank_drift(states)


def ranked_search_index(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The words of all articles, each with its pages in order of their rank, stored by word."""
    run_dir = run_dir or new_run_dir(spark, "search_index")
    ranks = wiki_ranks(spark, tables_dir, f"{run_dir}/ranking").select("page_id", "pagerank")
    I.write_index(I.ranked_index(X.filter_articles(page_fields(spark, tables_dir)), ranks), f"{run_dir}/index")
    return I.read_index(spark, f"{run_dir}/index")


def explain_top_ranks(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The pages that the wiki's top 300 pages get their rank from, and each one's share."""
    run_dir = run_dir or new_run_dir(spark, "explain_ranks")
    final = wiki_ranks(spark, tables_dir, run_dir)
    before = SnapshotStore(spark, f"{run_dir}/snapshots").load(R.ITERATIONS - 1)
    return T.rank_sources(T.top_ranks(final, digits=T.TIE_DIGITS), final, before)


def category_top_pages(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The ten highest-ranked articles of each wiki category."""
    ranks = wiki_ranks(spark, tables_dir, run_dir or new_run_dir(spark, "category_pages"))
    articles = X.strip_redirects(X.filter_articles(page_fields(spark, tables_dir)))
    return T.category_top_pages(X.extract_raw_links(articles), ranks)
