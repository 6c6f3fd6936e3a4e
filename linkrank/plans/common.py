"""Shared inputs of the jobs: the dump, its linked pages, edges and state."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import extract as X
from linkrank.operators import graph as G
from linkrank.operators.iterative import Scratch
from linkrank.sources.tables import read_table

log = logging.getLogger("linkrank")


def dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_pages")


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.read_page_lines(dump(spark, tables_dir))


def page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_page_fields(page_lines(spark, tables_dir))


def page_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.extract_page_info(page_lines(spark, tables_dir))


def linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.filter_linked_pages(page_info(spark, tables_dir))


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.edges_from_linked(linked(spark, tables_dir))


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same edges, for jobs that run long on them.  Links and titles both come
    from the linked pages, which are stored first, so the dump is parsed once."""
    return G.edges_from_linked(Scratch(spark, "linked-pages").keep(linked(spark, tables_dir)))


def seeded_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.build_graph(linked(spark, tables_dir))
