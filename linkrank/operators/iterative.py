"""Lineage cuts for iterative graph jobs.

Iterative jobs build a few steps lazily, then write the current vector to a
scratch folder below the shared folder and read it back, so plans stay small
and a lost executor only recomputes from the last cut.  Scratch folders made
by a run are removed by that run once a newer cut exists.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import new_run_dir

PART_ROWS = 1_000_000  # rows of one key that a cached table keeps together


@contextmanager
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Plan the jobs of a loop whole, without adaptive execution.

    A loop over tables that are already partitioned on their join keys leaves
    nothing to adapt, and planning again after every shuffle takes longer than a
    step on a small graph.  The tables have to be persisted inside too."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


class Scratch:
    """Numbered cuts of one iterative run.

    :meth:`keep` stores a table the whole run reads (edges, vertices);
    :meth:`cut` stores the current vector and removes rotating cuts older
    than the last ``keep_last``."""

    def __init__(self, spark: SparkSession, name: str, keep_last: int = 2):
        self.spark = spark
        self.folder = new_run_dir(spark, name)
        self.keep_last = keep_last
        self._count = 0
        self._rotating: list[str] = []
        self._persisted: list[DataFrame] = []

    def _write(self, df: DataFrame) -> tuple[str, DataFrame]:
        path = f"{self.folder}/cut_{self._count:05d}"
        self._count += 1
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` for the rest of the run and return it read back."""
        return self._write(df)[1]

    def partitioned(self, df: DataFrame, *keys: str, store: bool = True) -> DataFrame:
        """Store a table every step joins on ``keys`` (edges, vertices) and
        return it hash-partitioned on them and persisted.

        A Parquet read forgets how rows were partitioned, so the stored copy
        is repartitioned once and kept in executor memory and disk; a join
        on ``keys`` then shuffles only the other, narrow side each step.  A
        lost cached block is rebuilt from the stored copy, not from the
        lineage before it.  ``store=False`` skips the write for a table that
        is already a stored copy.  :meth:`release` drops the cached copies."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        base = self.keep(df) if store else df
        out = base.repartition(parts, *keys).persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(out)
        return out

    def release(self) -> None:
        """Unpersist the tables made by :meth:`partitioned`."""
        for df in self._persisted:
            df.unpersist()
        self._persisted = []

    def cut(self, df: DataFrame) -> DataFrame:
        """Store the current vector, return it read back, and drop older
        rotating cuts."""
        path, out = self._write(df)
        self._rotating.append(path)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        while len(self._rotating) > self.keep_last:
            old = jvm.org.apache.hadoop.fs.Path(self._rotating.pop(0))
            old.getFileSystem(conf).delete(old, True)
        return out


def narrow(df: DataFrame) -> DataFrame:
    """Mark the per-step side of a loop join (a vector with one row per
    vertex) as the hash-table side.

    The other side is a static table already hash-partitioned on the join
    key (:meth:`Scratch.partitioned`), so the join shuffles only this side
    and sorts neither.  Without the hint, adaptive execution may collect and
    broadcast the static table again at every step while it is small."""
    return df.hint("shuffle_hash")


class SpreadTable:
    """A static table that every step joins on ``key``, where one key may hold a large share of the rows.

    Cached partitions aren't split by adaptive execution.  So the rows of a key are
    dealt by ``other`` to parts of about ``part_rows`` rows, each part is placed by
    itself, and a join copies the narrow side's row of such a key to all its parts.
    The table of large keys has at most one row per ``part_rows`` rows."""

    def __init__(self, scratch: Scratch, df: DataFrame, key: str, other: str, part_rows: int = PART_ROWS):
        self._key = key
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
        self._large = scratch.keep(counts.select(key, F.ceil(F.col("_n") / part_rows).cast("int").alias("_parts")))
        self._any = not self._large.isEmpty()
        if self._any:
            part = F.pmod(F.xxhash64(other), F.coalesce("_parts", F.lit(1))).cast("int")
            df = df.join(self._large, key, "left").withColumn("_part", part).drop("_parts")
        self.rows = scratch.partitioned(df, *self._on, store=False)

    @property
    def _on(self) -> list[str]:
        return [self._key, "_part"] if self._any else [self._key]

    def join(self, vector: DataFrame) -> DataFrame:
        """The table's rows with the columns of ``vector``, which has one row per key."""
        if self._any:
            parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
            vector = vector.join(self._large, self._key, "left").withColumn("_part", F.explode(parts)).drop("_parts")
        return self.rows.join(narrow(vector), self._on).drop("_part")
