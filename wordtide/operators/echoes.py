"""Lines that repeat another feed's line within a bounded time.

The natural plan joins each line with all earlier ones of the same text, which
grows with the square of a frequent text.  Here time is cut into buckets as
long as the bound.  What precedes a line by at most the bound lies in the end
of the bucket before and in the beginning of its own, so two running looks
within buckets find the source, and a frequent text is spread over as many
tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_echoes(lines: DataFrame, seconds: int = 3600) -> DataFrame:
    """seq, feed_id, source_seq, source_feed_id and delay_seconds of every echo among ``lines`` (seq, feed_id, arrived_at, text).

    Lines are ordered by arrival, then seq.  An echo has a line before it with
    the same text, from another feed, at most ``seconds`` earlier; the first
    such line is its source.  The delay is in whole seconds, truncated.
    ``seq`` must be unique.  Lines without text are no echoes.
    """
    bound = seconds * 1_000_000
    at = F.unix_micros("arrived_at")
    rows = lines.where("text is not null").select(F.sha2("text", 256).alias("text"), at.alias("at"), "seq", "feed_id")
    rows = rows.withColumn("bucket", F.floor(F.col("at") / F.lit(bound)))
    bucket = Window.partitionBy("text", "bucket")
    forward, backward = bucket.orderBy("at", "seq"), bucket.orderBy(F.desc("at"), F.desc("seq"))
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1) for order in (forward, backward))
    line = F.struct("at", "seq", "feed_id")

    # In the own bucket: its first line, or the first one of another feed than that.
    rows = rows.withColumn("first", F.first(line).over(before))
    rows = rows.withColumn("second", F.first(F.when(F.col("feed_id") != F.col("first.feed_id"), line), ignorenulls=True).over(before))
    own = rows.select("seq", "feed_id", "at", other_feed(F.col("first"), F.col("second")).alias("source"))

    # In the bucket before: the first line since the earliest possible time, or the next one after it of another feed.
    changes = rows.withColumn("change", F.when(F.lag("feed_id").over(forward) != F.col("feed_id"), line))
    places = changes.withColumn("next", F.last("change", ignorenulls=True).over(after)).select("text", "bucket", "at", line.alias("line"), "next", F.lit(None).cast("bigint").alias("seq"), "feed_id")
    looks = rows.select("text", F.col("bucket") - 1, F.col("at") - bound, F.lit(None), F.lit(None), "seq", "feed_id")
    since = bucket.orderBy(F.desc("at"), F.col("seq").isNotNull(), F.desc("line.seq")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last(F.when(F.col("seq").isNull(), F.struct("line", "next")), ignorenulls=True).over(since)
    earlier = places.union(looks).withColumn("found", found).where("seq is not null")
    earlier = earlier.select("seq", "feed_id", F.col("at") + bound, other_feed(F.col("found.line"), F.col("found.next")).alias("source"))

    echoes = own.union(earlier).where("source is not null").groupBy("seq", "feed_id", "at").agg(F.min("source").alias("source"))
    delay = F.floor((F.col("at") - F.col("source.at")) / 1_000_000)
    return echoes.select("seq", "feed_id", F.col("source.seq").alias("source_seq"), F.col("source.feed_id").alias("source_feed_id"), delay.alias("delay_seconds"))


def other_feed(first: Column, second: Column) -> Column:
    """``first`` unless it is of the row's own feed, else ``second``."""
    return F.when(first["feed_id"] != F.col("feed_id"), first).otherwise(second)
