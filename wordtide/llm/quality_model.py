"""Score document quality with a logistic regression over hashed word n-grams.

The features of a text are its words and word pairs, and the same of the
words' shapes (letter case, digits and symbols, with runs of letters
shortened), hashed into a fixed number of columns.  Follow-the-regularised-leader updates fit the
weights on a bounded sample of labelled documents; scoring is a sparse dot
product in the tasks that read the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wordtide.llm.arrays import Words, hash_strings, ngram_hashes, slices, split_words

COLUMNS = 1 << 18
SAMPLE = 6000


def shapes(words: pa.Array) -> pa.Array:
    """Each word with runs of capitals, other letters and digits written as A, a and 0."""
    for pattern, letter in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"[0-9]+", "0")):
        words = pc.replace_substring_regex(words, pattern, letter)
    return words


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of every feature that occurs in a text, once each, sorted by row."""
    words = split_words(texts)
    rows, found = words.rows, []
    last = np.zeros(len(words.codes), bool)
    last[words.starts[1:][words.counts > 0] - 1] = True
    for salt, strings in enumerate((words.vocabulary, shapes(words.vocabulary))):
        hashes = hash_strings(strings)[words.codes] + np.uint64(salt)
        pairs = ngram_hashes(hashes, 2)
        if salt:
            pairs[:-1] += words.codes[:-1] == words.codes[1:]  # a word said twice differs from two words of one shape
        found.append(rows * COLUMNS + (ngram_hashes(hashes, 1) % COLUMNS).astype(np.int64))
        found.append((rows * COLUMNS + (pairs % COLUMNS).astype(np.int64))[~last])
    both = np.unique(np.concatenate(found))
    return both // COLUMNS, both % COLUMNS


def fit_ftrl(examples: list[np.ndarray], labels: list[int], passes: int = 5, alpha: float = 10.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last one is the bias, a feature of every example."""
    z, n = np.zeros(COLUMNS + 1), np.zeros(COLUMNS + 1)

    def weights(zi, ni):
        return np.where(np.abs(zi) > l1, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2), 0.0)

    for _ in range(passes):
        for columns, label in zip(examples, labels):
            at = np.append(columns, COLUMNS)
            value = np.append(np.full(len(columns), 1 / np.sqrt(max(1, len(columns)))), 1.0)
            w = weights(z[at], n[at])
            step = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += step - (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / alpha * w
            n[at] += step * step
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and label (0 or 1).  Rows with a null in either are
    left out, and of repeated ids the lowest label counts.  With no labelled
    document, all weights are 0 and every score is 0.5.
    """
    chosen = (
        labels.select("doc_id", F.col("label").cast("int")).dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows of two numbers

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, found = features(batch["text"])
            cuts = np.searchsorted(rows, np.arange(1, len(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array([x.astype(np.int32).tobytes() for x in np.split(found, cuts)], pa.binary())],
                names=["doc_id", "label", "features"],
            )

    fields = f"doc_id {dict(texts.dtypes)['doc_id']}, label int, features binary"
    rows = texts.mapInArrow(columns, fields).toPandas().drop_duplicates("doc_id")
    rows = rows.iloc[np.argsort(rows["features"].map(zlib.crc32), kind="stable")]  # a fixed order that mixes the labels
    return fit_ftrl([np.frombuffer(x, np.int32) for x in rows["features"]], rows["label"].tolist())


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score, the probability of label 1, for every row; texts without words get the bias alone."""
    weights = weights.astype(np.float32)
    rows = docs.select("doc_id", "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, column = features(batch["text"])
            size = np.bincount(row, minlength=len(batch))
            total = np.bincount(row, weights=weights[column], minlength=len(batch)) / np.sqrt(np.maximum(size, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-(total + weights[-1]))))], names=["doc_id", "score"])

    return rows.mapInArrow(scored, StructType([rows.schema["doc_id"], StructField("score", DoubleType())]))
