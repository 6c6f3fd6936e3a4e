"""Streaming sinks: an upsert (changelog) table and a per-batch append table.

Both are written from ``foreachBatch`` and keyed by the micro-batch id.  A
batch folder appears only once complete, and a batch replayed after a restart
finds its folder present and writes nothing, so every batch lands exactly
once.  The query's own checkpoint (offsets and state store) resumes the
stream; these tables only ever grow by whole batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.operators.rank import list_dir, path_exists, write_complete

BATCH_COL = "_batch"


class BatchTable:
    """Append-only table of per-batch folders ``batch_<id>``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_{batch_id:012d}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        path = self.batch_path(batch_id)
        if path_exists(self.spark, path):
            return
        write_complete(batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path)

    def rows(self) -> DataFrame:
        """Every stored row with the batch id it arrived in."""
        full = StructType(list(self.schema.fields)).add(BATCH_COL, "long")
        names = [n for n in list_dir(self.spark, self.folder) if n.startswith("batch_")]
        if not names:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(f"{self.folder}/batch_*")

    def read(self) -> DataFrame:
        return self.rows().drop(BATCH_COL)


class UpsertTable(BatchTable):
    """A table keyed by ``key`` fed with the updated rows of each batch of an
    update-mode aggregation: the current value of a key is its row from the
    latest batch that touched it.

    Every ``compact_every`` batches the current rows are written once more as
    ``snapshot_<id>``, complete or absent like a batch folder.  A read takes
    the latest snapshot and only the batches after it, so reading a stream
    that has run for many batches does not re-aggregate its whole history.
    Batch folders stay in place."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: list[str],
                 compact_every: int = 16):
        super().__init__(spark, folder, schema)
        self.key = key
        self.compact_every = compact_every

    def snapshot_path(self, batch_id: int) -> str:
        return f"{self.folder}/snapshot_{batch_id:012d}"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        super().write(batch, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            path = self.snapshot_path(batch_id)
            if not path_exists(self.spark, path):
                write_complete(self._current(self._rows_upto(batch_id))
                               .withColumn(BATCH_COL, F.lit(batch_id).cast("long")), path)

    def _rows_upto(self, last: int | None) -> DataFrame:
        """Rows of the latest snapshot and of the batches after it, up to
        batch ``last`` (all when None)."""
        full = StructType(list(self.schema.fields)).add(BATCH_COL, "long")
        names = list_dir(self.spark, self.folder)

        def batch_no(name: str) -> int:
            return int(name.rsplit("_", 1)[1])

        snaps = sorted(batch_no(n) for n in names if n.startswith("snapshot_")
                       and (last is None or batch_no(n) <= last))
        base = snaps[-1] if snaps else -1
        paths = [self.snapshot_path(base)] if snaps else []
        paths += [self.batch_path(b) for b in sorted(batch_no(n) for n in names if n.startswith("batch_"))
                  if b > base and (last is None or b <= last)]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def _current(self, rows: DataFrame) -> DataFrame:
        values = [f.name for f in self.schema.fields if f.name not in self.key]
        latest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return latest.select(*self.key, *[F.col("_v").getField(v).alias(v) for v in values])

    def read(self) -> DataFrame:
        return self._current(self._rows_upto(None))


def run_available(stream: DataFrame, checkpoint: str, on_batch=None, output_mode: str = "update",
                  file_path: str | None = None) -> None:
    """Run a streaming query over everything available now, then stop.

    With ``on_batch`` the batches go to ``foreachBatch``; with ``file_path``
    to Spark's exactly-once Parquet file sink (append mode)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if on_batch is not None:
        writer = writer.outputMode(output_mode).foreachBatch(on_batch)
    else:
        writer = writer.outputMode("append").format("parquet").option("path", file_path)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
