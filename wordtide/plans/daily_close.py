"""The closing of each day of the line feed: side table, word counts, totals and figures."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.time import utc_date
from wordtide.operators.counts import word_counts
from wordtide.operators.tokens import tokenize
from wordtide.session import run_dir
from wordtide.sinks import versioned
from wordtide.sinks.daily import read_days, replace_days
from wordtide.sources.tables import line_feed

COUNTS_SCHEMA = "word string, frequency bigint, day date"
LOST_SCHEMA = "seq bigint, feed_id bigint, arrived_at timestamp, copies bigint, day date"
FIGURES_SCHEMA = "lines bigint, copies bigint, lost_lines bigint, tokens bigint, distinct_words bigint, new_words bigint, top_word string, day date"


def close_days(feed: DataFrame, root: str, through: dt.date | None = None) -> DataFrame:
    """Close every day of ``feed`` that is not closed yet, up to ``through`` (or the last), and return all days' figures.

    The folder ``root`` holds four tables: ``lost`` (lines without text),
    ``counts`` (words by day), ``figures`` (one row a day) and ``totals``
    (frequency per word).  Days are closed in order: what arrives for a day
    after its closing is not counted.  The totals are committed last, together
    with the last closed day.  Until then nothing is closed, and the next run
    writes the same days again in place of what an interrupted run left.
    """
    spark = feed.sparkSession
    counts_root, lost_root, figures_root, totals_root = (os.path.join(root, name) for name in ("counts", "lost", "figures", "totals"))
    commit = versioned.latest_commit(spark, totals_root)
    rows = feed.select("seq", "feed_id", "arrived_at", "text", utc_date("arrived_at").alias("day"))
    if commit:
        # The bound on the time itself lets Spark skip files of closed days.
        closed = dt.date.fromisoformat(commit["closed"])
        rows = rows.where(F.col("arrived_at") >= F.lit(dt.datetime.combine(closed + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    if through:
        rows = rows.where(F.col("arrived_at") < F.lit(dt.datetime.combine(through + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    last = rows.agg(F.max("day")).first()[0]
    if last is None:
        return read_days(spark, figures_root, FIGURES_SCHEMA)
    rows = rows.where(F.col("day") <= F.lit(last))

    lines = rows.groupBy(*rows.columns).agg((F.count(F.lit(1)) - 1).alias("copies"))
    replace_days(lost_root, lines.where("text is null").select("seq", "feed_id", "arrived_at", "copies", "day"))
    replace_days(counts_root, word_counts(tokenize(lines, keep=["day"]), keys=["day"]))

    days = lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("copies"), F.count_if(F.col("text").isNull()).alias("lost_lines"))
    totals = versioned.read_latest(spark, totals_root) if commit else spark.createDataFrame([], "word string, frequency bigint")
    first_day = days.agg(F.min("day")).first()[0]
    counts = read_days(spark, counts_root, COUNTS_SCHEMA).where(F.col("day").between(first_day, last))
    top = F.min(F.struct((-F.col("frequency")).alias("order"), "word"))["word"]
    words = counts.groupBy("day").agg(F.sum("frequency").alias("tokens"), F.count(F.lit(1)).alias("distinct_words"), top.alias("top_word"))
    new = counts.groupBy("word").agg(F.min("day").alias("day")).join(totals, "word", "left_anti").groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    figures = days.join(words, "day", "left").join(new, "day", "left").fillna(0, ["tokens", "distinct_words", "new_words"])
    replace_days(figures_root, figures)

    summed = totals.unionByName(counts.select("word", "frequency")).groupBy("word").agg(F.sum("frequency").alias("frequency"))
    versioned.commit_version(spark, totals_root, summed, {"closed": last.isoformat()})
    return read_days(spark, figures_root, FIGURES_SCHEMA)


def daily_feed_close(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Close all days of the line feed and return each day's figures.

    With the ``output`` of an earlier run, only days after its last one are closed.
    """
    root = output or os.path.join(run_dir(spark, "daily_feed_close"), "days")
    figures = close_days(line_feed(spark, tables_dir), root)
    return figures.select("day", "lines", "copies", "lost_lines", "tokens", "distinct_words", "new_words", "top_word")
