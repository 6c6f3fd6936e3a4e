"""The operators of this package over the whole tables they are meant for.

Every function takes (spark, tables_dir), the folder of ``documents.parquet``,
``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import bpe, exactdedup, fillmiddle, licenses, linededup, mixing, neardup, quality, resampling, urls, warc
from linkrank.session import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates it belongs to."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"))


def verdicts_on_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the rule or learned verdict on it."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return linededup.delete_repeated_passages(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages"))


def exact_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its text."""
    return exactdedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the weighted mix takes from it."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licence notices found in it."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [x.values.to_numpy().astype("<u4") for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
             pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
             pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("decoded")])],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the bytes they decode to.

    The vocabulary is read from ``ranks_path``, by default the file RANKS_FILE in
    the folder that the environment variable TOKENIZER_DIR names."""
    ranks = bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), ranks, offsets=False).drop("text")
    return bpe.decode_texts(encoded, ranks).mapInArrow(
        _digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded, as digests."""
    return token_digests(_table(spark, tables_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance weight towards the benchmark's texts, and its rank in the sample drawn by it."""
    return resampling.rank_by_importance(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("text_hash")


def infilling_digests(docs: DataFrame) -> DataFrame:
    """The fill-in-middle form of every row of ``docs``, with digests of the output and of the text restored from it."""
    return fillmiddle.fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fillmiddle.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def infilling_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in its fill-in-middle form, as digests."""
    return infilling_digests(_table(spark, tables_dir, "documents"))
