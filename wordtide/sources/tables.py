"""Batch readers for the stored tables of a word-stream service.

Each table lives as Parquet under ``<tables_dir>/<name>.parquet``.  Readers
return plain DataFrames; callers select the columns they need so that Spark
prunes the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the service tables, used wherever a stream must be read
# without inferring its schema.
LINE_FEED_SCHEMA = "seq BIGINT, feed_id BIGINT, arrived_at TIMESTAMP, sent_at TIMESTAMP, text STRING"
LINE_STORE_SCHEMA = "id BIGINT, text STRING"
SNAPSHOTS_SCHEMA = "snapshot_id BIGINT, taken_at TIMESTAMP, texts ARRAY<STRING>"
COUNT_SINK_SCHEMA = "id BIGINT, word STRING, frequency INT, create_time TIMESTAMP"
FEEDS_SCHEMA = "feed_id BIGINT, host STRING, port INT, opened_at TIMESTAMP, label STRING"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def line_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines as received from the socket feeds: seq, feed_id, arrived_at, sent_at, text."""
    return read_table(spark, tables_dir, "line_feed")


def line_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored line table a count job scans: id, text."""
    return read_table(spark, tables_dir, "line_store")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table reads, one row per read: snapshot_id, taken_at, texts."""
    return read_table(spark, tables_dir, "snapshots")


def count_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only result table of earlier count runs."""
    return read_table(spark, tables_dir, "count_sink")


def feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The socket endpoints the line feed comes from."""
    return read_table(spark, tables_dir, "feeds")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared document table: doc_id, text and descriptive columns."""
    return read_table(spark, tables_dir, "documents")
