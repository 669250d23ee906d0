"""An inverted index of text lines, stored so that a search reads little of it.

The index has one row per word and line holding it.  Words are dealt to
shelves, each a partition folder, and sorted within their files.  A search for a word
opens only the folder of its shelf, and Parquet's statistics then skip the
row groups that lie before or after the word.  A word held by very many lines
is written by several tasks, so no task or file grows with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.counts import word_counts
from wordtide.operators.tokens import tokenize

LINES_PER_SHELF = 2_000
MAX_SHELVES = 10_000
ROWS_PER_FILE = 5_000_000


def word_weights(lines: DataFrame) -> DataFrame:
    """word, id, frequency, weight and the number of ``lines`` (id, text) holding the word.

    The weight is frequency * ln((N + 1) / (n + 1)) for N lines, n of which
    hold the word: 0 for a word of every line.
    """
    rows = word_counts(tokenize(lines, keep=["id"]), keys=["id"])
    holding = rows.groupBy("word").agg(F.count("*").alias("n_lines"))
    rarity = F.log(F.lit(float(lines.count() + 1)) / (F.col("n_lines") + 1))
    return rows.join(holding, "word").select("word", "id", "frequency", (F.col("frequency") * rarity).alias("weight"), "n_lines")


def shelf_of(word: Column, shelves: Column) -> Column:
    return F.pmod(F.xxhash64(word), shelves).cast("int")


def write_index(lines: DataFrame, path: str) -> None:
    """Index ``lines`` (id, text) as a new table at ``path``; an existing ``path`` is an error.

    The number of shelves grows with the number of lines and is kept in the
    table's folders, so that searches know it.
    """
    shelves = F.lit(min(1 + lines.count() // LINES_PER_SHELF, MAX_SHELVES))
    rows = word_weights(lines).withColumns({"shelves": shelves, "shelf": shelf_of(F.col("word"), shelves)})
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n_lines") / ROWS_PER_FILE))
    dealt = rows.repartition("shelf", part).drop("n_lines").sortWithinPartitions("shelf", "word", "id")
    dealt.write.partitionBy("shelves", "shelf").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole index: word, id, frequency and weight."""
    return spark.read.parquet(path).select("word", "id", "frequency", "weight")


def lines_with(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """Index rows of ``words``, read from their shelves only."""
    wanted = [(F.col("shelf") == shelf_of(F.lit(word), F.col("shelves"))) & (F.col("word") == word) for word in words]
    return spark.read.parquet(path).where(reduce(Column.__or__, wanted, F.lit(False))).select("word", "id", "frequency", "weight")


def best_lines(spark: SparkSession, path: str, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` lines that ``words`` mark most strongly: id, words found and score, the sum of their weights."""
    found = lines_with(spark, path, list(dict.fromkeys(words)))
    scores = found.groupBy("id").agg(F.count("*").alias("n_found"), F.sum("weight").alias("score"))
    return scores.orderBy(F.desc("score"), "id").limit(k)
