"""Count jobs over the stored line table that write to a result table.

The result table is append-only: each run adds one row per word with the
run's write time, and a rerun adds a second copy (the maintenance reports in
:mod:`wordtide.plans.sink_reports` undo that).  Counts are written as INT,
the result table's type; a count beyond the 32-bit range fails the job before
anything is committed.

The same jobs run against a database through :mod:`wordtide.sources.jdbc` and
:mod:`wordtide.sinks.jdbc`; the functions here use a Parquet result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counts import word_counts
from wordtide.operators.tokens import tokenize
from wordtide.session import run_dir
from wordtide.sinks.jdbc import stamped
from wordtide.sources import tables
from wordtide.sources.jdbc import jdbc_lines, jdbc_query_lines

# The caller's selection of stored lines: rows with lo <= id <= hi.
SELECTED_LINES_SQL = "SELECT id, text FROM line_store WHERE id >= :lo AND id <= :hi"
BIGINT_MIN = -(2**63)
BIGINT_MAX = 2**63 - 1


def append_to_table(counts: DataFrame, path: str) -> DataFrame:
    """Append stamped ``(word, frequency INT, create_time)`` rows to the Parquet table at ``path``."""
    stamped(counts).write.mode("append").parquet(path)
    return counts.sparkSession.read.parquet(path)


def store_word_count_append(spark: SparkSession, tables_dir: str, result_table: str | None = None) -> DataFrame:
    """Count every word over one read of the stored lines and append the counts to the result table.

    Returns the result table as read back; in a fresh folder that is exactly
    this run's rows.
    """
    path = result_table or os.path.join(run_dir(spark, "store_word_count_append"), "word_count_sum")
    counts = word_counts(tokenize(tables.line_store(spark, tables_dir).select("text")))
    return append_to_table(counts, path).select("word", "frequency", "create_time")


def selected_lines_word_count(
    spark: SparkSession,
    tables_dir: str,
    lo: int = BIGINT_MIN,
    hi: int = BIGINT_MAX,
    query: str = SELECTED_LINES_SQL,
) -> DataFrame:
    """Word counts over the stored lines a caller's SQL selects, with named parameters ``lo`` and ``hi``.

    The query runs as written over the ``line_store`` view, so Spark pushes
    its id range into the Parquet scan; the default range is the whole table.
    """
    tables.line_store(spark, tables_dir).createOrReplaceTempView("line_store")
    selected = spark.sql(query, args={"lo": int(lo), "hi": int(hi)})
    return word_counts(tokenize(selected.select("text")))


def database_word_count(spark: SparkSession, url: str, table: str, properties: dict, num_partitions: int = 8) -> DataFrame:
    """Word counts over a database table of lines, read once in parallel id ranges."""
    return word_counts(tokenize(jdbc_lines(spark, url, table, properties, num_partitions=num_partitions)))


def database_selected_word_count(
    spark: SparkSession, url: str, query: str, properties: dict, num_partitions: int = 8
) -> DataFrame:
    """Word counts over the lines a caller's query selects at the database."""
    return word_counts(tokenize(jdbc_query_lines(spark, url, query, properties, num_partitions=num_partitions)))


def database_count_job(
    spark: SparkSession,
    url: str,
    properties: dict,
    source_table: str,
    sink_table: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Count every word of a database line table and append the counts to a database result table.

    One read of ``source_table`` in parallel id ranges, a global count in
    Spark (exact, case-sensitive), then one append of ``(word, frequency,
    create_time)`` per word; returns the appended rows.
    """
    from wordtide.sinks.jdbc import append_counts

    counts = database_word_count(spark, url, source_table, properties, num_partitions)
    return append_counts(counts, url, sink_table, properties)
