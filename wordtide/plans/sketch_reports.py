"""Approximate reports with bounded memory per group.

Distinct counts use Spark's HyperLogLog++ aggregate, whose state is a fixed
number of registers per group whatever the data size; registers are built on
the map side and merged after the shuffle.  Frequent words come from a sketch
of fixed size in the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.time import floor_time
from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.tokens import tokenize
from wordtide.sources import tables

HOUR = 3600
# Relative standard deviation asked of HyperLogLog++: 1% keeps nearly every
# estimate within 5% and all within 10%.
DISTINCT_RSD = 0.01


def approx_hourly_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct words per UTC arrival hour; copies change nothing, so none are removed."""
    feed = tables.line_feed(spark, tables_dir).select("arrived_at", "text")
    tokens = tokenize(feed.withColumn("hour_start", floor_time("arrived_at", HOUR)), keep=["hour_start"])
    return tokens.groupBy("hour_start").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def approx_distinct_words_per_feed(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct words each feed has sent over the whole span."""
    feed = tables.line_feed(spark, tables_dir).select("feed_id", "text")
    tokens = tokenize(feed, keep=["feed_id"])
    return tokens.groupBy("feed_id").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def heavy_hitters(tokens: DataFrame, share: float) -> DataFrame:
    """Words that make up at least ``share`` of all ``tokens``, with estimated counts, in one pass.

    Spark's frequent-items sketch tracks 50 words for each that could reach
    ``share``.  That keeps every estimate within a tenth of ``share`` of all
    tokens, never below the true count, so no frequent word is missed.
    ``share`` must be at least 0.00005, as a sketch tracks a million words at
    most.  No tokens give no rows.
    """
    possible = math.ceil(1 / share)
    found = F.expr(f"approx_top_k(word, {2 * possible}, {50 * possible})").alias("found")
    words = tokens.agg(F.count(F.lit(1)).alias("total"), found).select("total", F.inline("found").alias("word", "estimated_frequency"))
    return words.where(F.col("estimated_frequency") >= F.lit(share) * F.col("total")).drop("total")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words making up at least ``share`` of all feed tokens over distinct deliveries."""
    lines = distinct_deliveries(tables.line_feed(spark, tables_dir).select("seq", "text"))
    return heavy_hitters(tokenize(lines), share)
