"""Reports over whole-table reads (snapshots): one row per read with all its lines.

A read is at most a few hundred lines, so exploding it keeps rows small; the
comparison of consecutive reads joins per-read word counts on a read-to-
predecessor map that holds one row per read, never the reads themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.operators.counts import word_counts
from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.tokens import explode_lines, tokenize
from wordtide.sources import tables


def snapshot_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every read: snapshot_id, taken_at, line_no, pos, word."""
    snaps = tables.snapshots(spark, tables_dir).select("snapshot_id", "taken_at", "texts")
    lines = explode_lines(snaps, keep=["snapshot_id", "taken_at"], line_no="line_no")
    return tokenize(lines, keep=["snapshot_id", "taken_at", "line_no"], pos="pos").select(
        "snapshot_id", "taken_at", "line_no", "pos", "word"
    )


def predecessors(reads: DataFrame) -> DataFrame:
    """Map each read to the read before it in (taken_at, snapshot_id) order.

    Reads are ordered within each hour; an hour's first read follows the last
    one of the hour before it that has any.  Only that step orders all hours.
    """
    reads = reads.select("snapshot_id", "taken_at", F.date_trunc("hour", "taken_at").alias("hour"))
    last = reads.groupBy("hour").agg(F.max_by("snapshot_id", F.struct("taken_at", "snapshot_id")).alias("last_id"))
    before = last.select("hour", F.lag("last_id").over(Window.orderBy("hour")).alias("carried_id"))
    within = F.lag("snapshot_id").over(Window.partitionBy("hour").orderBy("taken_at", "snapshot_id"))
    return reads.withColumn("within_id", within).join(before, "hour").select(
        "snapshot_id", F.coalesce("within_id", "carried_id").alias("previous_id")
    )


def snapshot_count_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read and word whose count changed since the previous read: both counts and the delta."""
    snaps = distinct_deliveries(
        tables.snapshots(spark, tables_dir).select("snapshot_id", "taken_at", "texts"), ["snapshot_id"]
    )
    lines = explode_lines(snaps, keep=["snapshot_id"])
    counts = word_counts(tokenize(lines, keep=["snapshot_id"]), keys=["snapshot_id"])
    pred = predecessors(snaps.select("snapshot_id", "taken_at"))
    # Counts of each read's predecessor, re-keyed to the read that follows it.
    previous = (
        pred.where(F.col("previous_id").isNotNull())
        .join(counts.withColumnRenamed("snapshot_id", "previous_id"), "previous_id")
        .select("snapshot_id", "word", F.col("frequency").alias("previous_frequency"))
    )
    joined = counts.join(previous, ["snapshot_id", "word"], "full_outer").select(
        "snapshot_id",
        "word",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("previous_frequency", F.lit(0)).cast("bigint").alias("previous_frequency"),
    )
    return joined.withColumn("delta", F.col("frequency") - F.col("previous_frequency")).where(F.col("delta") != 0)
