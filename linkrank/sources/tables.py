"""Explicit schemas and readers for the wiki tables.

Every read names its schema; nothing is inferred, so a changed or corrupt file
fails or yields NULLs instead of silently changing types, and Spark reads only
the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import table_path

SCHEMAS = {
    # page dump, one <page> element per line
    "wiki_pages": "html string",
    # edit feed
    "page_revisions": ("rev_id bigint, page_id bigint, ns int, title string, rev_ts timestamp, "
                       "received_at timestamp, editor string, minor boolean, comment string, "
                       "text string"),
    # stored ranking state, one tab-separated line per row
    "rank_state": "line string",
    # id-to-title dictionary, one tab-separated line per row
    "title_lines": "line string",
    # namespace list
    "wiki_namespaces": "ns int, name string, content boolean",
    # start pages of topics
    "topic_pages": "topic string, page_id bigint, weight double",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from a folder of tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a stream.

    The table is a single file or a folder of part files; part files that land
    in it later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a pattern may match a file as well as a folder; a plain path has to be a folder
    return reader.parquet(table_path(folder, name).replace(".parquet", "[.]parquet"))
