"""Loading received feed lines into the stored line table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.session import run_dir
from wordtide.sinks.batches import last_batch, read_batches, write_batch
from wordtide.sources.tables import line_feed, line_store

MAX_CHARACTERS = 1024
STORE_SCHEMA = "id bigint, text string, seq bigint"


def feed_to_store_load(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Append each line of the feed once to a copy of the line store: its seq, new id and stored text.

    ``output`` gets two tables: ``lines`` (id, text and the seq of loaded
    lines, which the store's own rows lack) and ``without-text`` (seq of lines
    that cannot be stored).  Loading into the same folder again adds only
    lines that are new.
    """
    output = output or run_dir(spark, "feed_to_store_load")
    lines, without_text = os.path.join(output, "lines"), os.path.join(output, "without-text")
    if last_batch(spark, lines) is None:
        write_batch(line_store(spark, tables_dir).select("id", "text", F.lit(None).cast("bigint").alias("seq")), lines, 0)

    feed = line_feed(spark, tables_dir).select("seq", F.left("text", F.lit(MAX_CHARACTERS)).alias("text")).distinct()
    _add_new(feed.where("text IS NULL").select("seq"), without_text, "seq bigint")

    top = read_batches(spark, lines, STORE_SCHEMA).agg(F.max("id")).first()[0] or 0
    loaded = feed.where("text IS NOT NULL").select((F.monotonically_increasing_id() + F.lit(top + 1)).alias("id"), "text", "seq")
    _add_new(loaded, lines, STORE_SCHEMA)
    return read_batches(spark, lines, STORE_SCHEMA).where("seq IS NOT NULL").select("seq", "id", "text")


def _add_new(rows: DataFrame, table: str, schema: str) -> None:
    """Append the ``rows`` whose seq ``table`` does not hold."""
    known = read_batches(rows.sparkSession, table, schema).where("seq IS NOT NULL").select("seq")
    last = last_batch(rows.sparkSession, table)
    write_batch(rows.join(known, "seq", "left_anti").select(rows.columns), table, 0 if last is None else last + 1)
