"""Damped rank updates over a stored state, and the iteration loop.

One step, with n the number of state rows and d the damping factor:

    pagerank'(v) = (1 - d) / n + d * SUM(pagerank(u) / size(links(u)) for rows u
                                        whose links name v)

SUM skips NULLs and is NULL when nothing is left, so a page that receives no
live rank becomes NULL, and rank sent to a page without a state row is lost.

The loop (:class:`PageRankLoop`) does not chain whole-state steps: a step's
output feeds the next step once, and the link lists never change.  It keeps

* ``weights`` (page_id, link_id, weight): every link of every state row, with
  weight 1/size(links) summed over repeated entries, hash-partitioned on
  page_id and persisted, so each step shuffles only the narrow rank table and
  the partially aggregated contributions;
* ``vertices`` (page_id, mult): the distinct pages of the state and their row
  counts;
* a narrow rank table (page_id, pagerank) per step, cut from its lineage after
  each step by a snapshot in the run folder or a reliable checkpoint.

The first step runs on the state rows themselves, so a start state whose
repeated page ids carry different ranks is handled exactly; from then on all
rows of a page share one rank.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.iterative import narrow

DAMPING = 0.85
ITERATIONS = 20
RANKS_SCHEMA = "page_id bigint, pagerank double"


def rank_contributions(state: DataFrame) -> DataFrame:
    """(link_id, contribution): each row's rank split evenly over its links."""
    return state.select(F.explode("links").alias("link_id"),
                        F.try_divide(F.col("pagerank"), F.size("links")).alias("contribution"))


def vertex_count(state: DataFrame) -> DataFrame:
    """One row: n, the number of state rows."""
    return state.agg(F.count(F.lit(1)).alias("n"))


def inbound_sums(contribs: DataFrame) -> DataFrame:
    """(link_id, inbound): SQL SUM of contributions per target (map-side
    combined, so hub targets do not pile up in one task)."""
    return contribs.groupBy("link_id").agg(F.sum("contribution").alias("inbound"))


def gather_contributions(state: DataFrame, contribs: DataFrame) -> DataFrame:
    """Every state row with the SUM of contributions to its page (NULL if none)."""
    sums = inbound_sums(contribs)
    return (state.alias("s")
            .join(sums.alias("c"), F.col("s.page_id") == F.col("c.link_id"), "left")
            .select("s.page_id", "s.links", "c.inbound"))


def damped(inbound, n, damping: float = DAMPING):
    """(1 - d) / n + d * inbound; NULL when inbound is NULL."""
    return F.try_divide(F.lit(1.0 - damping), n) + F.lit(damping) * inbound


def pagerank_step(state: DataFrame, damping: float = DAMPING, n=None) -> DataFrame:
    """One damped update of a whole state, links carried forward."""
    if n is None:
        n = vertex_count(state).select(F.col("n").cast("double")).scalar()
    g = gather_contributions(state, rank_contributions(state))
    return g.select("page_id", "links", damped(F.col("inbound"), n, damping).alias("pagerank"))


# ---------------------------------------------------------------- storage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_complete(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` so that ``path`` appears only when the write is complete.

    The data goes to a fresh attempt folder next to ``path`` and is renamed to
    ``path`` after the job commits; an existing ``path`` is an error, and a
    failed attempt leaves ``path`` absent."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).mode("errorifexists").save(attempt)
    fs, src = _fs(spark, attempt)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {attempt} as {path}")


class SnapshotStore:
    """Per-step rank snapshots ``pagerank_<i>`` in a run folder.

    A snapshot exists only once complete (see :func:`write_complete`), so the
    last complete step is the largest ``i`` present.  Snapshots hold the narrow
    rank table; the state of step ``i`` is the start state's links joined with
    ``pagerank_<i>``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, step: int) -> str:
        return f"{self.folder}/pagerank_{step}"

    def steps(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.folder):
            if name.startswith("pagerank_") and name[9:].isdigit():
                out.append(int(name[9:]))
        return sorted(out)

    def last_step(self) -> int | None:
        s = self.steps()
        return s[-1] if s else None

    def save(self, step: int, ranks: DataFrame) -> DataFrame:
        write_complete(ranks.select("page_id", "pagerank"), self.path(step))
        return self.load(step)

    def load(self, step: int) -> DataFrame:
        return self.spark.read.schema(RANKS_SCHEMA).parquet(self.path(step))


@dataclass
class PageRankLoop:
    """Iterate the damped update from ``start`` (page_id, links, pagerank).

    ``store`` decides how each step's ranks are kept; ``partitions`` is the
    hash partition count of the static tables (default: the session's shuffle
    partitions)."""

    start: DataFrame
    damping: float = DAMPING
    store: object = None
    partitions: int | None = None
    start_step: int = 0
    _static: dict = field(default_factory=dict)

    def __post_init__(self):
        spark = self.start.sparkSession
        if self.store is None:
            from linkrank.session import new_run_dir
            self.store = SnapshotStore(spark, new_run_dir(spark, "ranks"))
        p = self.partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        start = self.start.select("page_id", "links", "pagerank")
        weights = (start.select("page_id", F.explode("links").alias("link_id"),
                                F.try_divide(F.lit(1.0), F.size("links")).alias("w"))
                   .groupBy("page_id", "link_id").agg(F.sum("w").alias("weight"))
                   .repartition(p, "page_id")
                   .persist(StorageLevel.MEMORY_AND_DISK))
        vertices = (start.groupBy("page_id").agg(F.count(F.lit(1)).alias("mult"))
                    .repartition(p, "page_id")
                    .persist(StorageLevel.MEMORY_AND_DISK))
        n = vertices.agg(F.sum("mult")).first()[0] or 0
        self._static = {"weights": weights, "vertices": vertices, "n": float(n), "start": start, "parts": p}

    @property
    def n(self) -> float:
        return self._static["n"]

    @property
    def vertices(self) -> DataFrame:
        return self._static["vertices"]

    def _update(self, contribs: DataFrame) -> DataFrame:
        sums = inbound_sums(contribs)
        v = self.vertices
        return (v.join(narrow(sums), v.page_id == sums.link_id, "left")
                .select(v.page_id, damped(F.col("inbound"), F.lit(self.n), self.damping)
                        .alias("pagerank")))

    def first_step(self) -> DataFrame:
        return self._update(rank_contributions(self._static["start"]))

    def next_step(self, ranks: DataFrame) -> DataFrame:
        w = self._static["weights"]
        contribs = (w.join(narrow(ranks), "page_id")
                    .select("link_id", (F.col("weight") * F.col("pagerank")).alias("contribution")))
        return self._update(contribs)

    def steps(self, ranks: DataFrame, count: int) -> DataFrame:
        """(page_id, rank_0 ... rank_<count>): a narrow rank table and the ranks
        after each of ``count`` further updates, planned as one job.

        A page also gets a row without weight from itself, which brings along its
        earlier ranks, so an update shuffles once and reads the last one once."""
        if "carried" not in self._static:
            pages = self.vertices.select("page_id", F.col("page_id").alias("link_id"), F.lit(None).cast("double").alias("weight"))
            inner = self._static["weights"].join(narrow(self.vertices.select(F.col("page_id").alias("link_id"))), "link_id", "left_semi")
            self._static["carried"] = (inner.select("page_id", "link_id", "weight").unionByName(pages)
                                       .repartition(self._static["parts"], "page_id")
                                       .persist(StorageLevel.MEMORY_AND_DISK))
        links = self._static["carried"]
        cur = ranks.select("page_id", F.col("pagerank").alias("rank_0"))
        for i in range(count):
            own = [F.max(F.when(F.col("weight").isNull(), F.col(f"rank_{j}"))).alias(f"rank_{j}") for j in range(i + 1)]
            sums = (links.join(narrow(cur), "page_id").groupBy("link_id")
                    .agg(*own, F.sum(F.col("weight") * F.col(f"rank_{i}")).alias("inbound")))
            cur = sums.select(F.col("link_id").alias("page_id"), *[f"rank_{j}" for j in range(i + 1)],
                              damped(F.col("inbound"), F.lit(self.n), self.damping).alias(f"rank_{i + 1}"))
        return cur

    def run(self, steps: int, ranks: DataFrame | None = None, on_step=None) -> DataFrame:
        """Apply ``steps`` updates and return the last narrow rank table.

        ``ranks`` resumes from a narrow rank table of step ``start_step``
        (for example a snapshot); without it the first update runs on the
        start rows.  ``on_step(i, prev, cur)`` is called after each stored
        step and may return True to stop early."""
        cur = ranks
        for i in range(1, steps + 1):
            step_no = self.start_step + i
            nxt = self.first_step() if cur is None else self.next_step(cur)
            nxt = self.store.save(step_no, nxt)
            prev, cur = cur, nxt
            if on_step is not None and on_step(step_no, prev, cur):
                break
        if cur is None:
            cur = self._static["start"].groupBy("page_id").agg(F.first("pagerank").alias("pagerank"))
        return cur

    def state(self, ranks: DataFrame) -> DataFrame:
        """Row-level state (page_id, links, pagerank): the start rows with the
        ranks of a step."""
        s = self._static["start"].select("page_id", "links")
        return s.join(ranks, "page_id", "inner").select("page_id", "links", "pagerank")

    def release(self) -> None:
        for key in {"weights", "vertices", "carried"} & set(self._static):
            self._static[key].unpersist()
        if hasattr(self.store, "release"):
            self.store.release()


def step_stats(prev: DataFrame | None, cur: DataFrame, vertices: DataFrame, step: int) -> DataFrame:
    """One row of per-step monitoring figures over a narrow rank table.

    ``prev`` is the previous step's rows (page_id, pagerank, mult), or None at
    step 0; ``cur`` is (page_id, pagerank, mult)."""
    agg = cur.agg(F.sum("mult").alias("vertices"),
                  F.sum(F.when(F.col("pagerank").isNull(), F.col("mult")).otherwise(0)).alias("null_ranks"),
                  F.sum(F.col("pagerank") * F.col("mult")).alias("rank_sum"),
                  F.max("pagerank").alias("max_rank"))
    if prev is None:
        l1 = F.lit(None).cast("double")
    else:
        l1 = (prev.alias("p").join(cur.alias("c"), "page_id")
              .where(F.col("p.pagerank").isNotNull() & F.col("c.pagerank").isNotNull())
              .agg(F.sum(F.abs(F.col("c.pagerank") - F.col("p.pagerank")) * F.col("p.mult")))
              .scalar())
    return agg.select(F.lit(step).alias("step"),
                      F.col("vertices").cast("long"), F.col("null_ranks").cast("long"),
                      "rank_sum", "max_rank", l1.alias("l1_change"))
