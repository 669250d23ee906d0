"""Phrases of any length that recur across lines.

A phrase recurs only if every part of it does.  So lengths are searched in
doubling steps: having found where phrases of ``n`` words recur, only places
that begin and end with such a phrase are looked at for lengths up to ``2 n``.
Ordinary text drops out after a few steps, and only lines with long set
expressions go on.  Equal lines are counted as one line with a weight.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import SEPARATOR_CLASS


def recurring_phrases(lines: DataFrame, folder: str, least: int = 5) -> DataFrame:
    """phrase, words and lines of every phrase of two or more words found in ``least`` or more of ``lines`` (id, text).

    A phrase within a longer one of equally many lines is left out.  Words are
    the non-empty pieces between separators; a line counts once, however often
    it holds the phrase.  ``id`` must be unique.  Each step's tables are kept in
    ``folder``.
    """
    spark = lines.sparkSession

    def kept(rows: DataFrame, *name: str) -> DataFrame:
        path = os.path.join(folder, *name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    words = F.filter(F.split("text", SEPARATOR_CLASS), lambda w: w != "")
    same = lines.select("id", F.array_join(words, " ").alias("text")).groupBy("text").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    texts = kept(same.select("id", "n", F.split("text", " ").alias("words")).where(F.size("words") > 1), "texts")
    open_texts = texts.withColumn("recurs", F.transform("words", lambda w: F.lit(True)))
    found, length = [], 1
    while not open_texts.isEmpty():
        step = f"words-{2 * length}"
        phrases = F.flatten(F.transform(F.sequence(F.lit(length + 1), F.lit(2 * length)), lambda size: F.transform(places(size, length), lambda at: phrase(at, size))))
        counted = open_texts.select("n", F.explode(F.array_distinct(phrases)).alias("phrase")).groupBy("phrase").agg(F.sum("n").alias("lines"))
        found.append(kept(counted.where(F.col("lines") >= least), step, "phrases"))
        length *= 2
        longest = found[-1].where(F.size(F.split("phrase", " ")) == length)
        at = open_texts.select("id", "words", F.explode(places(F.lit(length), length // 2)).alias("at")).select("id", "at", phrase(F.col("at"), F.lit(length)).alias("phrase"))
        starts = at.join(longest, "phrase", "left_semi").groupBy("id").agg(F.collect_set("at").alias("starts"))
        # A longer phrase needs a second start.
        starts = kept(starts.where(F.size("starts") > 1), step, "starts")
        recurs = F.transform(F.sequence(F.lit(1), F.size("words")), lambda at: F.array_contains("starts", at))
        open_texts = texts.join(starts, "id").select("id", "n", "words", recurs.alias("recurs"))
    return longest_of_equal(reduce(DataFrame.union, found)) if found else spark.createDataFrame([], "phrase string, words int, lines bigint")


def places(size: Column, known: int) -> Column:
    """Where (from 1) a phrase of ``size`` words may recur: one of ``known`` words does at its beginning and at its end."""
    fits = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(fits, lambda at: F.get("recurs", at - 1) & F.get("recurs", at + size - known - 1))


def phrase(at: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", at, size), " ")


def longest_of_equal(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that a longer one of equally many lines holds.

    If there is one, there is also one that is a single word longer.
    """
    rest = F.array(F.regexp_replace("phrase", " [^ ]*\\z", ""), F.regexp_replace("phrase", "\\A[^ ]* ", ""))
    held = phrases.select(F.explode(rest).alias("phrase"), "lines")
    return phrases.join(held, ["phrase", "lines"], "left_anti").select("phrase", F.size(F.split("phrase", " ")).alias("words"), "lines")
