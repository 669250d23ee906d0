"""Processing-time windows on a live stream, closed even when the stream goes quiet.

A watermark moves only with data, so the last window of a quiet socket would
never close.  A ``rate`` stream adds a heartbeat row every few seconds with
the current time, no word and weight 0; it moves the watermark, and the
zero-weight groups it creates are removed after the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.tokens import exclude_line
from wordtide.streaming.windows import windowed_stream_counts


def heartbeat(spark: SparkSession, every_seconds: int = 1) -> DataFrame:
    """A stream of ``(ts, text "", weight 0)`` rows, one per ``every_seconds``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    beats = rate.where(F.col("value") % every_seconds == 0)
    return beats.select(F.col("timestamp").alias("ts"), F.lit("").alias("text"), F.lit(0).cast("bigint").alias("weight"))


def live_window_counts(
    spark: SparkSession, lines: DataFrame, size: str = "3 seconds", delay: str = "0 seconds", excluded: str = "simple"
) -> DataFrame:
    """Window counts of a live ``(text, ts)`` line stream stamped with arrival time, with a heartbeat."""
    data = exclude_line(lines, excluded).select("ts", "text", F.lit(1).cast("bigint").alias("weight"))
    return windowed_stream_counts(data.unionByName(heartbeat(spark)), "ts", size, delay)
