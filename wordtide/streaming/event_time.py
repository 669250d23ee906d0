"""Event-time window counts that drop late rows, and the side table of what they drop.

A row is late when its window had ended, by more than the delay, before the
newest event of all earlier arrival minutes.  That depends on the rows alone,
not on how the stream was cut into micro-batches.  Between batches two things
are kept: the newest event time so far, and the counts of windows still open.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.counts import windowed_word_counts
from wordtide.operators.tokens import tokenize
from wordtide.sinks.batches import read_batches, write_batch
from wordtide.streaming.in_order import MINUTE_US

WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, frequency bigint"
DROPPED_SCHEMA = "seq bigint, feed_id bigint, sent_at timestamp, arrived_at timestamp, window_start timestamp"


def mark_late(lines: DataFrame, newest_us: int | None, size_seconds: int, delay_seconds: int) -> DataFrame:
    """``lines`` with window_start and late; ``newest_us`` is the newest event before them.

    Rows without an event time are late and have no window.  The running
    maximum is over one row a minute, so it needs no partitions.
    """
    minute = F.floor(F.unix_micros("arrived_at") / F.lit(MINUTE_US))
    lines = lines.withColumns({"_minute": minute, "_event_us": F.unix_micros("sent_at")})
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = lines.groupBy("_minute").agg(F.max("_event_us").alias("_newest"))
    before = F.greatest(F.max("_newest").over(earlier), F.lit(newest_us).cast("bigint"))
    minutes = minutes.select("_minute", before.alias("_before"))

    size_us = size_seconds * 1_000_000
    start = F.col("_event_us") - F.pmod("_event_us", F.lit(size_us))
    closed = start + F.lit(size_us) <= F.col("_before") - F.lit(delay_seconds * 1_000_000)
    marked = lines.join(minutes, "_minute").withColumns(
        {"window_start": F.timestamp_micros(start), "late": F.col("sent_at").isNull() | F.coalesce(closed, F.lit(False))}
    )
    return marked.drop("_minute", "_event_us", "_before")


def event_window_step(root: str, counts: str, dropped: str, size_seconds: int, delay_seconds: int) -> Callable[..., None]:
    """A step that writes each window's word counts to ``counts`` once it closes, and late rows to ``dropped``."""
    newest_table, open_table = os.path.join(root, "newest-event"), os.path.join(root, "open-windows")

    def step(lines: DataFrame, batch_id: int, last: bool = False) -> None:
        spark = lines.sparkSession
        row = read_batches(spark, newest_table, "newest_us bigint", [batch_id - 1]).first()
        newest = row["newest_us"] if row else None
        marked = mark_late(lines, newest, size_seconds, delay_seconds)
        write_batch(marked.where("late").select("seq", "feed_id", "sent_at", "arrived_at", "window_start"), dropped, batch_id)

        tokens = tokenize(marked.where("not late"), keep=["sent_at"])
        totals = windowed_word_counts(tokens, "sent_at", f"{size_seconds} seconds")
        totals = totals.unionByName(read_batches(spark, open_table, WINDOW_COUNT_SCHEMA, [batch_id - 1]))
        totals = totals.groupBy("window_start", "window_end", "word").agg(F.sum("frequency").alias("frequency"))

        latest = lines.agg(F.greatest(F.max(F.unix_micros("sent_at")), F.lit(newest).cast("bigint")).alias("newest_us"))
        newest = latest.first()["newest_us"]
        closed = F.unix_micros("window_end") <= F.lit((newest or 0) - delay_seconds * 1_000_000)
        closed = F.lit(last) | closed
        totals = totals.persist()
        try:
            write_batch(totals.where(closed), counts, batch_id)
            write_batch(totals.where(~closed), open_table, batch_id)
        finally:
            totals.unpersist()
        write_batch(spark.createDataFrame([(newest,)], "newest_us bigint"), newest_table, batch_id)

    return step
