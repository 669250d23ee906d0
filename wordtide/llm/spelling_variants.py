"""Group spelling variants: frequent words that are one slip apart.

Two words are near if inserting, deleting or replacing one letter turns one
into the other.  Near words are found by pivotal bigrams:

1. Each word's bigrams are ordered from rare to frequent.  Its prefix is the
   first three and all as frequent as the third.
2. Dynamic programming chooses two bigrams of the prefix that do not overlap
   and are rarest together, the word's pivots.
3. One slip spoils at most one pivot.  The other is in the near word too, and
   in its prefix, if that word's prefix reaches at least as far into the
   order; otherwise the near word's pivots are in this word's prefix.
4. The slip lies on one side of the kept pivot, so on its other side both
   words are equal.  Pivots therefore meet prefixes at the same position from
   the start, after the same letters, or at the same position from the end,
   before the same letters.  The edit distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.stored import stored

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LATIN_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GRAMS = "word string, reach long, part long, pivot boolean"


def lower_latin(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, LATIN_CAPITALS, LATIN_CAPITALS.lower()))


def count_words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """word and n for every word of at least ``shortest`` letters with ``least`` occurrences in ``docs``."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    words = words.where(F.length("run") >= shortest).select(lower_latin(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def choose_pivots(prefix: list[tuple[int, int]]) -> set[int]:
    """Positions of the two bigrams that do not overlap and have the smallest sum of frequencies.

    ``prefix`` has the position and frequency of each bigram by position.
    """
    nothing = float("inf"), ()
    best, apart, waiting = nothing, nothing, []  # the best pair so far; the rarest bigram that ends before this one; those that may overlap it
    for at, count in prefix:
        while waiting and waiting[0][1][0] <= at - 2:
            apart = min(apart, waiting.pop(0))
        best = min(best, (apart[0] + count, (*apart[1], at)))
        waiting.append((count, (at,)))
    return set(best[1])


def keyed_bigrams(word: str, rank: dict[str, int], counts: dict[str, int]) -> Iterator[tuple]:
    """Rows of ``GRAMS``: each bigram of the word's prefix with a hash of all before it and one of all after it."""
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    reach = sorted(rank[g] for g in grams)[2]
    prefix = [i for i, g in enumerate(grams) if rank[g] <= reach]
    pivots = choose_pivots([(i, counts[grams[i]]) for i in prefix])
    for i in prefix:
        for part in (f"{i}<{word[: i + 2]}", f"{len(word) - i}>{word[i:]}"):
            yield word, reach, int.from_bytes(xxhash.xxh64_digest(part), signed=True), i in pivots


def near_words(words: DataFrame) -> DataFrame:
    """word and near for every two near words of ``words`` (word, of at least 4 letters each), both ways round."""
    letters = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(letters, lambda i: F.substring("word", i, 2))).alias("gram"))
    # At most the square of the alphabet of 90 letters.
    found = grams.groupBy("gram").count().orderBy("count", "gram").collect()
    counts = {r["gram"]: r["count"] for r in found}
    rank = {gram: i for i, gram in enumerate(counts)}

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for word in batch["word"] for row in keyed_bigrams(word, rank, counts)]
            yield pd.DataFrame(rows, columns=["word", "reach", "part", "pivot"])

    keys = stored(words.select("word").mapInPandas(keyed, GRAMS), "bigrams")
    pivots = keys.where("pivot").select("part", F.col("word").alias("near"), F.col("reach").alias("near_reach"))
    met = keys.join(pivots, "part").where("near_reach <= reach and word != near")
    met = met.where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
    return met.union(met.select("near", "word")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last form reached, for ``forms`` (word, form) without cycles.

    Each round doubles the steps taken, so rounds grow with the logarithm of
    the longest chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.toDF("root", "next")
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for the frequent words of ``docs``.

    Words are runs of Latin letters, A-Z lower-cased, of at least ``shortest``
    letters (4 or more) and ``least`` occurrences.  ``form`` is the most frequent near
    word, the first in code-point order among equals, if it occurs at least ``factor``
    (2 or more) times as often; else it is null.  ``root`` is the last form reached
    by following forms, and the word itself if it has none.  ``n_near`` counts near
    words.  Null texts have no words; repeated rows count again; other columns are
    ignored; a table without frequent words gives no rows.
    """
    words = stored(count_words(docs, shortest, least), "words")
    near = near_words(words).join(words.toDF("near", "near_n"), "near")
    rank = F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(rank).alias("best"))
    form_n = -F.col("best.order")
    rows = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form_n >= factor * F.col("n"), F.struct(F.col("best.word").alias("word"), form_n.alias("n"))).alias("form")
    )
    rows = stored(rows.select("word", "n", "n_near", F.col("form.word").alias("form"), F.col("form.n").alias("form_n")), "forms")
    roots = follow_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
