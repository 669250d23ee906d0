"""Corrections for words that are one slip away from a far more frequent word.

Two words are one slip apart exactly if they meet in a string that each of
them is, or becomes by leaving out one character.  So words are joined on those
strings instead of being compared with each other, and the places of the
characters left out tell slips from two unrelated changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters and combining marks only, four or more.
SPELLED_WORD = "\\A[\\p{L}\\p{M}]{4,}\\z"


def shortened(counts: DataFrame) -> DataFrame:
    """Each word (word, frequency) under itself (``at`` 0) and under itself without its character ``at``, ``left_out``."""
    without = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda at: F.struct(
            F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word"))).alias("key"),
            at.alias("at"),
            F.substring("word", at, F.lit(1)).alias("left_out"),
        ),
    )
    whole = F.array(F.struct(F.col("word").alias("key"), F.lit(0).alias("at"), F.lit("").alias("left_out")))
    return counts.select("word", "frequency", F.inline(F.concat(whole, without)))


def suggest_corrections(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """word, frequency, suggestion and suggestion_frequency for the words of ``counts`` (word, frequency) with a correction.

    A correction is ``ratio`` or more times as frequent and one character
    inserted, deleted, replaced or swapped with its neighbour away.  The most
    frequent one is suggested, of equals the smallest.
    """
    words = counts.where(F.col("word").rlike(SPELLED_WORD))
    rare = shortened(words)
    often = shortened(words.where(F.col("frequency") >= ratio)).select(
        "key", F.col("word").alias("suggestion"), F.col("frequency").alias("suggestion_frequency"), F.col("at").alias("other_at"), F.col("left_out").alias("other_left_out")
    )
    inserted_or_deleted = (F.col("at") == 0) | (F.col("other_at") == 0)
    replaced = F.col("at") == F.col("other_at")
    swapped = (F.abs(F.col("at") - F.col("other_at")) == 1) & (F.col("left_out") == F.col("other_left_out"))
    near = rare.join(often, "key").where((F.col("suggestion_frequency") >= ratio * F.col("frequency")) & (inserted_or_deleted | replaced | swapped))
    best = F.min(F.struct((-F.col("suggestion_frequency")).alias("order"), "suggestion")).alias("best")
    return near.groupBy("word", "frequency").agg(best).select("word", "frequency", "best.suggestion", (-F.col("best.order")).alias("suggestion_frequency"))
