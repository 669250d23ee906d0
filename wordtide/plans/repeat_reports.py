"""Repeat-interval reports over the stored line feed.

Gaps are computed by :func:`wordtide.operators.repeats.repeat_gaps`, which
splits every word's history into time buckets so that a very frequent word is
sorted by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.repeats import repeat_gaps
from wordtide.operators.tokens import drop_blank, tokenize
from wordtide.sources import tables
from wordtide.streaming.windows import gather_windows

# Quantile sketch accuracy: the rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeat on the feed by arrival time: seq, pos, word, arrived_at, gap_seconds.

    Blank and NULL lines are dropped; redelivered copies count as sightings.
    """
    feed = drop_blank(tables.line_feed(spark, tables_dir).select("seq", "arrived_at", "text"))
    tokens = tokenize(feed, keep=["seq", "arrived_at"], pos="pos")
    return repeat_gaps(tokens, "arrived_at")


def repeat_interval_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repeat of a word in sender event time over distinct deliveries with a sent_at.

    Lines take far less room than their words, so they are brought together by time before they are cut.  Copies of a
    line have its sent_at and meet there too.
    """
    feed = tables.line_feed(spark, tables_dir).select("seq", "sent_at", "text")
    feed = drop_blank(feed.where(F.col("sent_at").isNotNull()))
    feed = distinct_deliveries(gather_windows(feed, "10 minutes", time_col="sent_at", join=True))
    tokens = tokenize(feed, keep=["seq", "sent_at", "window_start"], pos="pos")
    gaps = repeat_gaps(tokens, "sent_at", bucket="window_start")
    return gaps.select("seq", "pos", "word", "sent_at", "gap_seconds")


def repeat_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeated word: number of gaps and the shortest, longest and mean gap."""
    return (
        arrival_gaps(spark, tables_dir)
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("repeats"),
            F.min("gap_seconds").alias("min_gap"),
            F.max("gap_seconds").alias("max_gap"),
            F.avg("gap_seconds").alias("mean_gap"),
        )
    )


def approx_repeat_gap_quantiles(spark: SparkSession, tables_dir: str, min_repeats: int = 100) -> DataFrame:
    """Median, 90th and 99th percentile gap of each word with at least ``min_repeats`` gaps.

    ``percentile_approx`` keeps a mergeable quantile summary per word, built
    map-side, so even the most frequent word needs bounded memory per task.
    """
    q = (
        arrival_gaps(spark, tables_dir)
        .groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("repeats"),
            F.percentile_approx("gap_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .where(F.col("repeats") >= min_repeats)
    )
    return q.select(
        "word",
        "repeats",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
