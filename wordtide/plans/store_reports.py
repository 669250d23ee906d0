"""Reports over the stored line table.

The store compares text case-insensitively; every report here compares words
and texts exactly, as Spark's binary string ordering does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.counts import word_counts
from wordtide.operators.phrases import recurring_phrases
from wordtide.operators.search_index import read_index, write_index
from wordtide.operators.tokens import adjacent_pairs, tokenize
from wordtide.plans.feed_counts import case_fold_collisions
from wordtide.session import run_dir
from wordtide.sources import tables

# The SQL the token view answers: one row per token, not aggregated.
TOKEN_PROJECTION_SQL = "select word, frequency from word_count"
# The running-total form of the same view.
TOKEN_TOTALS_SQL = "select word, sum(frequency) as frequency from word_count group by word"
TOKEN_VIEW = "word_count"


def register_token_view(tokens: DataFrame, name: str = TOKEN_VIEW) -> DataFrame:
    """Register weighted tokens ``(word, frequency)`` as temporary view ``name``."""
    view = tokens.select("word", "frequency")
    view.createOrReplaceTempView(name)
    return view


def token_sql_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the stored lines as view ``word_count``, returned by the projection SQL."""
    lines = tables.line_store(spark, tables_dir).select("text")
    register_token_view(tokenize(lines, weight="frequency"))
    return spark.sql(TOKEN_PROJECTION_SQL)


def store_word_totals_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word totals of the stored lines, by the grouping SQL over the token view."""
    lines = tables.line_store(spark, tables_dir).select("text")
    register_token_view(tokenize(lines, weight="frequency"))
    return spark.sql(TOKEN_TOTALS_SQL)


def store_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per word over every stored line."""
    return word_counts(tokenize(tables.line_store(spark, tables_dir).select("text")))


def store_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every stored line: line id, position from 0, word."""
    lines = tables.line_store(spark, tables_dir).select("id", "text")
    return tokenize(lines, keep=["id"], pos="pos").select("id", "pos", "word")


def adjacent_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each ordered pair of neighbouring words within a stored line."""
    lines = tables.line_store(spark, tables_dir).select("text")
    pairs = adjacent_pairs(lines)
    return pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("frequency"))


def case_insensitive_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-line words that differ only in letter case, grouped by their lower-case form."""
    return case_fold_collisions(store_word_count(spark, tables_dir))


def store_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts held under two or more ids, with the number of ids and the smallest and largest."""
    store = tables.line_store(spark, tables_dir).select("id", "text")
    return (
        store.groupBy("text")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where(F.col("copies") >= 2)
    )


def stored_line_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Index the stored lines by word and return the index as read back; search it with ``search_index.best_lines``."""
    path = output or f"{run_dir(spark, 'stored_line_search_index')}/index"
    write_index(tables.line_store(spark, tables_dir).select("id", "text"), path)
    return read_index(spark, path)


def frequent_phrases(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Phrases of any length that stand on five or more stored lines, such as set expressions and boilerplate."""
    folder = output or f"{run_dir(spark, 'frequent_phrases')}/phrases"
    return recurring_phrases(tables.line_store(spark, tables_dir).select("id", "text"), folder)
