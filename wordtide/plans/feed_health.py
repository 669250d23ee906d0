"""Operational reports on the line feed: validation, arrival rate, silences and event-time lag.

These look at lines, not tokens.  Copies share a delivery number, so per-seq
facts come from one aggregate on (feed, seq) that also counts the copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import DEFAULT_EXCLUDED_LINE, code_points, is_blank
from wordtide.functions.time import floor_time, utc_date
from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.echoes import find_echoes
from wordtide.operators.tokens import drop_blank
from wordtide.session import run_dir
from wordtide.sources import tables

MAX_LINE_CHARS = 1024
MINUTE = 60


def line_class(text: str = "text", excluded: str = DEFAULT_EXCLUDED_LINE, max_chars: int = MAX_LINE_CHARS):
    """The first class that fits a line: null_text, blank, excluded, too_long or kept."""
    t = F.col(text)
    return (
        F.when(t.isNull(), "null_text")
        .when(is_blank(t), "blank")
        .when(t == F.lit(excluded), "excluded")
        .when(code_points(t) > max_chars, "too_long")
        .otherwise("kept")
    )


CLASSES = ["null_text", "blank", "excluded", "too_long", "kept"]
QUARANTINED = ["null_text", "blank", "too_long"]


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (feed_id, seq) with the line, its class and its number of deliveries."""
    feed = tables.line_feed(spark, tables_dir).select("feed_id", "seq", "arrived_at", "sent_at", "text")
    lines = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("deliveries"))
    return lines.withColumn("reason", line_class())


def validation_counts(classified: DataFrame) -> DataFrame:
    """Per feed: distinct lines in each class and the number of extra copies."""
    aggs = [F.count(F.when(F.col("reason") == c, 1)).alias(c) for c in CLASSES]
    copies = F.sum(F.col("deliveries") - 1).cast("bigint").alias("copies")
    return classified.groupBy("feed_id").agg(*aggs, copies)


def feed_line_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Sort feed lines into good and bad ones and return the per-feed counts.

    Each line is written once to the table ``output``, in the folder
    ``outcome=passed`` or ``outcome=quarantined``, with the reason; the counts
    are read from there.
    """
    output = output or os.path.join(run_dir(spark, "feed_line_validation"), "lines")
    outcome = F.when(F.col("reason").isin(QUARANTINED), "quarantined").otherwise("passed")
    classify_lines(spark, tables_dir).withColumn("outcome", outcome).write.partitionBy("outcome").parquet(output)
    return validation_counts(spark.read.parquet(output))


def feed_arrival_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and arrival minute: distinct lines, extra copies, NULL and blank lines, with the host."""
    feed = tables.line_feed(spark, tables_dir).select("feed_id", "seq", "arrived_at", "text")
    feed = feed.withColumn("minute_start", floor_time("arrived_at", MINUTE))
    per_seq = feed.groupBy("feed_id", "minute_start", "seq").agg(
        F.bool_or(F.col("text").isNull()).alias("is_null"),
        F.bool_or(is_blank("text")).alias("is_blank"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    rates = per_seq.groupBy("feed_id", "minute_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("copies"),
        F.count_if("is_null").alias("null_lines"),
        F.count_if("is_blank").alias("blank_lines"),
    )
    hosts = tables.feeds(spark, tables_dir).select("feed_id", "host")
    return rates.join(hosts, "feed_id", "left").select(
        "feed_id", "minute_start", "host", "lines", "copies", "null_lines", "blank_lines"
    )


def feed_silence_periods(spark: SparkSession, tables_dir: str, min_seconds: int = 600) -> DataFrame:
    """Gaps of more than ``min_seconds`` between consecutive distinct arrivals of a feed.

    Distinct arrival times are first reduced per feed and minute to their
    first and last value, which is all a gap longer than a minute can start
    or end at; the ordering window then sees at most one pair per busy minute.
    """
    if min_seconds < MINUTE:
        raise ValueError(f"min_seconds must be at least {MINUTE}")
    feed = tables.line_feed(spark, tables_dir).select("feed_id", "arrived_at")
    minute = feed.groupBy("feed_id", floor_time("arrived_at", MINUTE).alias("m")).agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")
    )
    order = Window.partitionBy("feed_id").orderBy("m")
    gaps = minute.select(
        "feed_id",
        F.lag("last_at").over(order).alias("silence_start"),
        F.col("first_at").alias("silence_end"),
    ).where(F.col("silence_start").isNotNull())
    micros = F.unix_micros("silence_end") - F.unix_micros("silence_start")
    gaps = gaps.withColumn("_us", micros).where(F.col("_us") > F.lit(min_seconds * 1_000_000))
    return gaps.select(
        "feed_id", "silence_start", "silence_end", F.floor(F.col("_us") / F.lit(1_000_000)).cast("bigint").alias("seconds")
    )


def feed_event_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC arrival day: distinct lines by event-time lag band, and the largest lag."""
    feed = tables.line_feed(spark, tables_dir).select("feed_id", "seq", "arrived_at", "sent_at")
    lines = feed.dropDuplicates(["seq"]).withColumn("day", utc_date("arrived_at"))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    lines = lines.withColumn("_lag", lag_us)
    s = 1_000_000
    lag = F.col("_lag")
    bands = {
        "no_time": lag.isNull(),
        "ahead": lag < 0,
        "under_1s": (lag >= 0) & (lag < s),
        "s1_to_5": (lag >= s) & (lag < 5 * s),
        "s5_to_60": (lag >= 5 * s) & (lag < 60 * s),
        "m1_to_10": (lag >= 60 * s) & (lag < 600 * s),
        "over_10m": lag >= 600 * s,
    }
    aggs = [F.count(F.when(cond, 1)).alias(name) for name, cond in bands.items()]
    return lines.groupBy("feed_id", "day").agg(*aggs, (F.max("_lag") / F.lit(float(s))).alias("max_lag_seconds"))


def cross_feed_echoes(spark: SparkSession, tables_dir: str, seconds: int = 3600) -> DataFrame:
    """Lines that repeat another feed's line within an hour, as mirrored feeds do; blank lines are left out."""
    feed = tables.line_feed(spark, tables_dir).select("seq", "feed_id", "arrived_at", "text")
    return find_echoes(distinct_deliveries(drop_blank(feed)), seconds)
