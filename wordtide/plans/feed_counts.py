"""Word-count reports over the line feed and the document table.

Each function takes the session and the folder holding the tables, and
returns a lazy DataFrame.  Feed reports that count "each delivery once" first
drop redelivered copies by delivery number (``seq``); the others count every
delivered row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import has_non_separator_space, words
from wordtide.functions.time import floor_time, utc_date
from wordtide.functions.unicode import fold_case, nfc
from wordtide.operators.counts import top_words, top_words_per_group, windowed_word_counts, word_counts
from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.spelling import suggest_corrections
from wordtide.operators.tokens import tokenize
from wordtide.session import run_dir
from wordtide.sources import tables

HOUR = 3600


def _distinct_feed(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    feed = tables.line_feed(spark, tables_dir).select("seq", *[c for c in cols if c != "seq"])
    return distinct_deliveries(feed)


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per word over the text of every document row."""
    docs = tables.documents(spark, tables_dir).select("text")
    return word_counts(tokenize(docs))


def feed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per word over the whole line feed as delivered, copies included."""
    feed = tables.line_feed(spark, tables_dir).select("text")
    return word_counts(tokenize(feed))


def deduplicated_feed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per word over the line feed with each delivery number counted once."""
    return word_counts(tokenize(_distinct_feed(spark, tables_dir, "text")))


def feed_word_count_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per feed and word over distinct deliveries, with the word's share of its feed.

    Feed totals come from a second, tiny aggregate joined back on feed_id;
    adaptive execution broadcasts it once its measured size is known, instead
    of a window that would move all of a busy feed's words into one task.
    """
    tokens = tokenize(_distinct_feed(spark, tables_dir, "feed_id", "text"), keep=["feed_id"])
    counts = word_counts(tokens, keys=["feed_id"])
    totals = counts.groupBy("feed_id").agg(F.sum("frequency").alias("_feed_tokens"))
    return counts.join(totals, "feed_id").select(
        "feed_id", "word", "frequency", (F.col("frequency") / F.col("_feed_tokens")).alias("share")
    )


def top_words_overall(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the feed over distinct deliveries, ranked from 1."""
    return top_words(deduplicated_feed_word_count(spark, tables_dir), k)


def event_time_window_count(spark: SparkSession, tables_dir: str, size: str = "2 seconds") -> DataFrame:
    """Tokens per word and tumbling window of the sender's event time; rows without one are left out."""
    feed = tables.line_feed(spark, tables_dir).select("sent_at", "text").where(F.col("sent_at").isNotNull())
    return windowed_word_counts(tokenize(feed, keep=["sent_at"]), "sent_at", size)


def _tokens_and_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and word: tokens, and lines holding the word.

    Each line is cut once and contributes one row per token (weight for
    tokens) and one per distinct word (weight for lines), so both totals come
    from a single aggregate with a map-side partial step and no distinct count.
    """
    cut = lines.select(*keys, words("text").alias("_w"))
    tokens = F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("_t"), F.lit(0).alias("_l")))
    holding = F.transform(F.array_distinct("_w"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("_t"), F.lit(1).alias("_l")))
    return cut.select(*keys, F.inline(F.concat(tokens, holding)))


def _day_word_lines(spark: SparkSession, tables_dir: str, period: str, period_col) -> DataFrame:
    """Per period and word: tokens and distinct lines holding the word."""
    lines = _distinct_feed(spark, tables_dir, "arrived_at", "text").withColumn(period, period_col)
    return (
        _tokens_and_lines(lines, [period])
        .groupBy(period, "word")
        .agg(F.sum("_t").cast("bigint").alias("frequency"), F.sum("_l").cast("bigint").alias("lines"))
    )


def daily_word_count_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day and word: tokens over distinct deliveries and lines holding it."""
    return _day_word_lines(spark, tables_dir, "day", utc_date("arrived_at"))


def write_daily_word_count(counts: DataFrame, path: str) -> None:
    """Write daily counts as a new Parquet table partitioned by day; an existing ``path`` is an error.

    Rows are gathered by day first, so that a day gets few files; Spark splits days that are large.
    """
    counts.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)


def daily_word_count(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Build the per-day word count table and return it as read back from storage."""
    path = output or os.path.join(run_dir(spark, "daily_word_count"), "daily_word_count")
    write_daily_word_count(daily_word_count_frame(spark, tables_dir), path)
    return spark.read.parquet(path).select("day", "word", "frequency", "lines")


def _hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _distinct_feed(spark, tables_dir, "arrived_at", "text")
    lines = lines.withColumn("hour_start", floor_time("arrived_at", HOUR))
    return word_counts(tokenize(lines, keep=["hour_start"]), keys=["hour_start"])


def hourly_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each arrival hour over distinct deliveries."""
    return top_words_per_group(_hourly_counts(spark, tables_dir), ["hour_start"], k)


def hourly_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: distinct lines, NULL lines, tokens and exact distinct words."""
    lines = _distinct_feed(spark, tables_dir, "arrived_at", "text")
    lines = lines.withColumn("hour_start", floor_time("arrived_at", HOUR))
    line_stats = lines.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_lines"),
    )
    vocab = word_counts(tokenize(lines, keep=["hour_start"]), keys=["hour_start"])
    word_stats = vocab.groupBy("hour_start").agg(
        F.sum("frequency").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    out = line_stats.join(word_stats, "hour_start", "left")
    return out.select(
        "hour_start",
        "lines",
        "null_lines",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def new_words_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour with tokens: words first seen in it, and words seen by its end.

    Only the first-sighting hour of each word is kept, then counted per hour;
    the running total runs over one row per hour, a small frame.
    """
    feed = tables.line_feed(spark, tables_dir).select("arrived_at", "text")
    tokens = tokenize(feed, keep=["arrived_at"])
    hours = tokens.select(floor_time("arrived_at", HOUR).alias("hour_start")).distinct()
    first = tokens.groupBy("word").agg(F.min("arrived_at").alias("first_seen"))
    new = first.groupBy(floor_time("first_seen", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("new_words")
    )
    out = hours.join(new, "hour_start", "left").withColumn("new_words", F.coalesce("new_words", F.lit(0)))
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(
        "hour_start",
        F.col("new_words").cast("bigint").alias("new_words"),
        F.sum("new_words").over(running).cast("bigint").alias("seen_words"),
    )


def trending_words(
    spark: SparkSession, tables_dir: str, min_count: int = 50, factor: int = 3
) -> DataFrame:
    """Words whose count in an hour is at least ``min_count`` and ``factor`` times the hour before."""
    counts = _hourly_counts(spark, tables_dir)
    previous = counts.select(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        "word",
        F.col("frequency").alias("previous_frequency"),
    )
    hot = counts.where(F.col("frequency") >= min_count)
    out = hot.join(previous, ["hour_start", "word"], "left").withColumn(
        "previous_frequency", F.coalesce("previous_frequency", F.lit(0)).cast("bigint")
    )
    return out.where(F.col("frequency") >= factor * F.col("previous_frequency")).select(
        "hour_start", "word", "frequency", "previous_frequency"
    )


def word_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: first and last arrival of a line holding it, its tokens and its distinct lines."""
    lines = _distinct_feed(spark, tables_dir, "arrived_at", "text")
    return (
        _tokens_and_lines(lines, ["arrived_at"])
        .groupBy("word")
        .agg(
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            F.sum("_t").cast("bigint").alias("sightings"),
            F.sum("_l").cast("bigint").alias("lines"),
        )
    )


def nonseparator_space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, tokens holding a no-break or ideographic space or a control character."""
    lines = _distinct_feed(spark, tables_dir, "feed_id", "text").where(has_non_separator_space("text"))
    tokens = tokenize(lines, keep=["feed_id"]).where(has_non_separator_space("word"))
    return word_counts(tokens, keys=["feed_id"])


def unicode_form_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that differ as stored but are equal in Unicode NFC, with all their forms.

    Normalization runs once per distinct word, after the counts have collapsed
    the tokens, so the Python step sees the vocabulary, not the token stream.
    """
    counts = deduplicated_feed_word_count(spark, tables_dir)
    return (
        counts.withColumn("composed", nfc("word"))
        .groupBy("composed")
        .agg(F.sort_array(F.collect_list("word")).alias("forms"), F.sum("frequency").alias("frequency"))
        .where(F.size("forms") >= 2)
    )


def case_fold_collisions(counts: DataFrame) -> DataFrame:
    """Group word counts by their lower-case mapping; keep groups with two or more spellings."""
    return (
        counts.withColumn("folded", fold_case("word"))
        .groupBy("folded")
        .agg(F.sort_array(F.collect_list("word")).alias("spellings"), F.sum("frequency").alias("frequency"))
        .where(F.size("spellings") >= 2)
        .select("folded", "spellings", F.size("spellings").cast("int").alias("spelling_count"), "frequency")
    )


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed words that look misspelled, each with the most frequent word one slip away.

    The word counts are written first, as rare and frequent words are both taken from them.
    """
    path = os.path.join(run_dir(spark, "spelling_suggestions"), "counts")
    deduplicated_feed_word_count(spark, tables_dir).write.parquet(path)
    return suggest_corrections(spark.read.schema("word string, frequency bigint").parquet(path))
