"""Word counts: global, per key, per tumbling window, ranked, and as typed records.

All counts are ``groupBy`` aggregations, so Spark adds a partial aggregate
before the shuffle: a hot word is summed on each map task first and only one
row per task and word crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INT_MAX = 2_147_483_647


def word_counts(tokens: DataFrame, keys: Sequence[str] = (), word: str = "word", weight: str | None = None) -> DataFrame:
    """Tokens per ``keys`` and word as ``frequency`` BIGINT.

    With ``weight`` the weights are summed instead of rows counted.
    """
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return tokens.groupBy(*keys, word).agg(agg.cast("bigint").alias("frequency"))


def windowed_word_counts(
    tokens: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str] = (),
    word: str = "word",
    weight: str | None = None,
) -> DataFrame:
    """Tokens per epoch-aligned tumbling window ``[start, start + size)``, ``keys`` and word.

    Returns ``keys``, window_start, window_end, word and frequency; groups
    whose weights sum to 0 (closing or heartbeat rows) are left out.
    """
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = tokens.groupBy(F.window(time_col, size).alias("w"), *keys, word).agg(agg.cast("bigint").alias("frequency"))
    if weight is not None:
        counted = counted.where(F.col("frequency") > 0)
    return counted.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        word,
        "frequency",
    )


def checked_int(c: Column, what: str = "frequency") -> Column:
    """``c`` as INT; the query fails instead of wrapping when it exceeds the 32-bit range."""
    return F.when(c > F.lit(INT_MAX), F.raise_error(F.lit(f"{what} exceeds the 32-bit INT range"))).otherwise(
        c.cast("int")
    )


def count_records(counts: DataFrame, word: str = "word", frequency: str = "frequency") -> DataFrame:
    """Turn counts into typed records ``(word STRING, frequency INT)`` for a 32-bit result table."""
    return counts.select(F.col(word).alias("word"), checked_int(F.col(frequency)).alias("frequency"))


def top_words(counts: DataFrame, k: int, frequency: str = "frequency", word: str = "word") -> DataFrame:
    """The ``k`` most frequent words overall, ties to the smaller word, with ``rank`` from 1.

    ``orderBy().limit()`` plans a per-partition top-k followed by one small
    merge, so no task ever sees more than ``k`` rows per input partition.
    """
    order = [F.col(frequency).desc(), F.col(word).asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", word, frequency)


def top_words_per_group(
    counts: DataFrame, group: Sequence[str], k: int, frequency: str = "frequency", word: str = "word"
) -> DataFrame:
    """The ``k`` most frequent words of each group, ties to the smaller word, with ``rank`` from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(frequency).desc(), F.col(word).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*group, "rank", word, frequency)
