"""Turn raw documents into a deduplicated, mixed and tokenised training corpus.

STAGES lists (name, function); each function takes (spark, docs, tables_dir)
and works on all rows that the stage before it kept.  Every stage is written
to the shared folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import bpe, exactdedup, mixing, neardup, quality
from linkrank.llm.queries import RANKS_FILE
from linkrank.session import new_run_dir, table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects.

    Null and empty texts are too short and go; repeated rows are judged alike."""
    return quality.keep_good_texts(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, that with the largest doc_id.

    Null counts as an empty text.  Rows that share both doc_id and text stay together,
    and a row without a doc_id stays if no other row has its text."""
    return exactdedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id.

    Texts without words have no copies.  If ids are missing or repeat, rows count as
    documents of their own, and the first row of a group stays."""
    return neardup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the weighted mix takes, each as often as it takes them.

    A missing source is a source like any other.  Texts without words are not taken."""
    return mixing.draw_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every row, checked by decoding them again; no ids for a null or empty text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), ranks, offsets=False, verify=True)
    return encoded.select("doc_id", "source", "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
