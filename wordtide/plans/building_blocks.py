"""The single steps of the word-count jobs, each run over a whole stored table.

These expose every filter, tokenizer, projection, aggregate and sink of the
jobs on its own, so each step can be inspected, tested and reused; the full
jobs in :mod:`wordtide.plans.stream_jobs` and :mod:`wordtide.plans.store_jobs`
compose them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counts import count_records, windowed_word_counts, word_counts
from wordtide.operators.tokens import drop_blank, exclude_line, explode_lines, tokenize, tokenize_arrays
from wordtide.plans.repeat_reports import arrival_gaps
from wordtide.plans.store_reports import store_word_count
from wordtide.session import run_dir
from wordtide.sinks.text import COUNT_PREFIX, pair_line, write_lines
from wordtide.sources import tables


def filter_excluded_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose whole text is not exactly ``simple``; NULL text is kept."""
    return exclude_line(tables.line_feed(spark, tables_dir))


def filter_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a character above U+0020; NULL and blank lines are dropped."""
    return drop_blank(tables.line_feed(spark, tables_dir))


def tokenize_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted tokens ``(word, 1)`` of every feed line."""
    return tokenize(tables.line_feed(spark, tables_dir).select("text"), weight="frequency")


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered tokens of every feed line: seq, pos from 0, word."""
    feed = tables.line_feed(spark, tables_dir).select("seq", "text")
    return tokenize(feed, keep=["seq"], pos="pos").select("seq", "pos", "word")


def tokenize_line_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted tokens of every line of every whole-table read."""
    snaps = tables.snapshots(spark, tables_dir).select("snapshot_id", "texts")
    return tokenize_arrays(snaps, keep=["snapshot_id"]).select("snapshot_id", "word", "frequency")


def keyed_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted feed tokens keyed by word, weights summed."""
    return word_counts(tokenize_pairs(spark, tables_dir), weight="frequency")


def project_count_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-line counts as typed records (word STRING, frequency INT)."""
    return count_records(store_word_count(spark, tables_dir))


def snapshot_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every read, stamped with the read's one timestamp."""
    snaps = tables.snapshots(spark, tables_dir).select("snapshot_id", "taken_at", "texts")
    lines = explode_lines(snaps, keep=["snapshot_id", "taken_at"], line_no="line_no")
    return lines.withColumnRenamed("taken_at", "ts").select("snapshot_id", "ts", "line_no", "text")


def arrival_window_count(spark: SparkSession, tables_dir: str, size: str = "3 seconds") -> DataFrame:
    """Feed tokens per word and tumbling window of arrival time, lines exactly ``simple`` skipped."""
    feed = exclude_line(tables.line_feed(spark, tables_dir).select("arrived_at", "text"))
    return windowed_word_counts(tokenize(feed, keep=["arrived_at"]), "arrived_at", size)


def repeat_interval_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repeat on the stored feed by arrival time, with the whole seconds since the previous one."""
    return arrival_gaps(spark, tables_dir).select("seq", "pos", "word", "arrived_at", "gap_seconds")


def sink_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-line counts written as ``(word,frequency)`` text lines and read back."""
    path = os.path.join(run_dir(spark, "sink_text_lines"), "lines")
    write_lines(store_word_count(spark, tables_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def sink_prefixed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-line counts written as ``word count print>(word,frequency)`` text lines and read back."""
    path = os.path.join(run_dir(spark, "sink_prefixed_lines"), "lines")
    write_lines(store_word_count(spark, tables_dir), path, pair_line(prefix=COUNT_PREFIX))
    return spark.read.text(path).withColumnRenamed("value", "line")
