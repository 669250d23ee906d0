"""Maintenance reports over the append-only result table of count runs.

Reruns append the same words again, so a word can have many rows.  "Latest
per word" is a ``max`` over a struct ordered by (has a time, time, id), an
aggregate with a map-side partial step; unlike a ranking window it never
needs all rows of one word in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.plans.store_reports import store_word_count
from wordtide.sources import tables


def latest_per_word(sink: DataFrame) -> DataFrame:
    """One row per word: the row with the largest create_time among timed rows, else the
    largest id among untimed ones; remaining ties go to the largest id."""
    best = F.max(
        F.struct(
            F.col("create_time").isNotNull().alias("timed"),
            F.col("create_time"),
            F.col("id"),
            F.col("frequency"),
        )
    ).alias("b")
    return sink.groupBy("word").agg(best).select(
        "word", F.col("b.frequency").alias("frequency"), F.col("b.create_time").alias("create_time"), F.col("b.id").alias("id")
    )


def sink_latest_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest written count per word of the result table."""
    sink = tables.count_sink(spark, tables_dir).select("id", "word", "frequency", "create_time")
    return latest_per_word(sink)


def sink_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, frequency) pairs held by more than one row, with id and time ranges."""
    sink = tables.count_sink(spark, tables_dir).select("id", "word", "frequency", "create_time")
    return (
        sink.groupBy("word", "frequency")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("create_time").alias("first_time"),
            F.max("create_time").alias("last_time"),
        )
        .where(F.col("copies") > 1)
    )


def reconcile(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Words whose stored and counted frequencies differ; a missing side is NULL."""
    s = stored.select("word", F.col("frequency").cast("bigint").alias("stored_frequency"))
    c = counted.select("word", F.col("frequency").cast("bigint").alias("counted_frequency"))
    joined = s.join(c, "word", "full_outer")
    return joined.where(~F.col("stored_frequency").eqNullSafe(F.col("counted_frequency")))


def sink_store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words where the result table's latest count disagrees with a fresh count of the store."""
    stored = sink_latest_per_word(spark, tables_dir)
    return reconcile(stored, store_word_count(spark, tables_dir))


def count_history(sink: DataFrame) -> DataFrame:
    """Periods of constant count: word, valid_from, valid_to (null for the last) and frequency.

    Rows without a time are left out; of rows written at the same time the one
    with the largest id counts.  One sort per word serves all steps.  A word
    has one row per count run, so its rows grow with the runs, not with the text.
    """
    by_time = Window.partitionBy("word").orderBy("create_time", "id")
    rows = sink.where("create_time is not null").select("word", "create_time", "id", "frequency")
    rows = rows.withColumn("next", F.lead("create_time").over(by_time)).where("next is null or next > create_time")
    rows = rows.withColumn("before", F.struct(F.lag("frequency").over(by_time).alias("f"), F.lag("id").over(by_time).alias("id")))
    rows = rows.where("before.id is null or not (before.f <=> frequency)")
    return rows.select("word", F.col("create_time").alias("valid_from"), F.lead("create_time").over(by_time).alias("valid_to"), "frequency")


def counts_as_of(history: DataFrame, time: Column) -> DataFrame:
    """word and frequency as last written up to ``time``; words first written later have no row."""
    valid = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
    return history.where(valid).select("word", "frequency")


def sink_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each word's count in the result table changed over time."""
    return count_history(tables.count_sink(spark, tables_dir))
