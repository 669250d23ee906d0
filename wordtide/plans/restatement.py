"""Daily word counts by sender time that are corrected when late lines arrive."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.time import utc_date
from wordtide.operators.counts import word_counts
from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.tokens import tokenize
from wordtide.session import run_dir
from wordtide.sinks import fs
from wordtide.sinks.daily import read_days, replace_days
from wordtide.sources.tables import line_feed

COUNTS_SCHEMA = "word string, frequency bigint, day date"


def dated_lines(feed: DataFrame) -> DataFrame:
    """Each delivered line once, with the UTC day it was sent on; lines without a sender time are left out."""
    lines = distinct_deliveries(feed.where("sent_at is not null").select("seq", "sent_at", "arrived_at", "text"))
    return lines.withColumn("day", utc_date("sent_at"))


def is_late() -> Column:
    """Whether a line arrived after the midnight that closes its day."""
    return utc_date("arrived_at") > F.col("day")


def publish_days(lines: DataFrame, root: str) -> list[str]:
    """Publish the word counts of every day of ``lines`` as they stood when the day closed."""
    return replace_days(root, word_counts(tokenize(lines.where(~is_late()), keep=["day"]), keys=["day"]))


def restate_days(lines: DataFrame, root: str) -> DataFrame:
    """Correct the table at ``root`` for late ``lines``; returns the counts that changed.

    Only days with late lines are counted again, and only those whose counts
    differ are replaced, so a repeated correction writes nothing.  The changes
    have day, word, published_frequency (0 for a new word) and
    restated_frequency; they are kept in the table's folder.
    """
    spark = lines.sparkSession
    days = lines.where(is_late()).select("day").distinct()  # no more rows than days, so Spark can send them to all tasks
    counted = word_counts(tokenize(lines.join(days, "day", "left_semi"), keep=["day"]), keys=["day"])
    published = read_days(spark, root, COUNTS_SCHEMA).join(days, "day", "left_semi")
    both = published.withColumnRenamed("frequency", "published").join(counted, ["day", "word"], "full_outer")
    changed = both.where(~F.col("published").eqNullSafe(F.col("frequency"))).select(
        "day", "word", F.coalesce("published", F.lit(0)).alias("published_frequency"), F.coalesce("frequency", F.lit(0)).alias("restated_frequency")
    )
    changes = os.path.join(root, "changes", uuid.uuid4().hex[:12])
    changed.write.parquet(changes)
    changed = spark.read.schema(changed.schema).parquet(changes)
    replace_days(root, counted.join(changed.select("day").distinct(), "day", "left_semi"))
    return changed


def late_day_restatement(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish each day's word counts as of its closing, then correct them for lines that came later.

    With the ``output`` of an earlier run, its table is corrected and only new
    changes are returned.
    """
    root = output or os.path.join(run_dir(spark, "late_day_restatement"), "counts")
    lines = dated_lines(line_feed(spark, tables_dir))
    if not fs.exists(spark, root):
        publish_days(lines, root)
    return restate_days(lines, root)
