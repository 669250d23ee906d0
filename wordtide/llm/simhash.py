"""Link documents whose SimHash fingerprints differ in few bits.

1. Each text becomes 64 bits, a majority vote of the hashes of its shingles.
   Documents with equal fingerprints become one node.
2. Fingerprints meet in blocks: they are cut into two parts more than bits
   may differ, so two linked ones agree in at least two whole parts.
3. A block's fingerprints have a table of their distances to reference
   fingerprints.  By the triangle inequality a pair whose distances to some
   reference differ by more than the allowed bits cannot be linked.  Rows
   sorted by the first column of the table meet only those within reach; the
   other columns and then the fingerprints themselves decide on the rest.
4. Each task reports one link a fingerprint at most, enough to keep together
   what is linked.  A block over ``BLOCK`` rows is cut into parts, and every
   two parts meet in a task of their own.

References alone cannot bring pairs together: distances to a reference are so
alike that about half of all unrelated pairs stay within reach of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import Words, ragged, slices, split_words
from wordtide.llm.components import components
from wordtide.llm.stored import stored

SEED = 42
STEP = 1 << 18
BLOCK = 1 << 15
TASK_ROWS = 1 << 16
REFERENCES = np.random.default_rng(23).integers(0, 1 << 64, 12, dtype=np.uint64)


def joined(words: Words, first: int, last: int, n: int) -> pa.Array:
    """The n words from each position of ``first`` to ``last``, joined by a space."""
    texts = words.vocabulary.take(pa.array(words.codes[first : last + n - 1]))
    return pc.binary_join_element_wise(*(texts[k : k + last - first] for k in range(n)), " ")


def hashed(shingles: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in shingles.cast(pa.binary()).to_pylist()), np.uint64, len(shingles))


def fingerprints(texts: pa.Array, n: int) -> np.ndarray:
    """A bit of a text's fingerprint is set if it is in over half of its shingles' hashes."""
    words = split_words(texts, lower=True)
    votes = np.zeros((len(texts), 64), np.int64)
    counts, rows = words.counts, words.rows
    whole = np.arange(len(rows)) + n <= words.starts[1:][rows]
    for at in range(0, len(rows) - n + 1, STEP):
        last = min(at + STEP, len(rows) - n + 1)
        own = whole[at:last]
        bits = np.unpackbits(hashed(joined(words, at, last, n).filter(pa.array(own))).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, first = np.unique(rows[at:last][own], return_index=True)
        if len(row):
            votes[row] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    for row in np.flatnonzero((counts > 0) & (counts < n)).tolist():
        start, end = words.starts[row : row + 2]
        votes[row] = np.unpackbits(hashed(joined(words, start, start + 1, end - start)).view(np.uint8), bitorder="little")
    shingles = np.where(counts < n, np.minimum(counts, 1), counts - n + 1)
    return np.packbits(2 * votes > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint_documents(docs: DataFrame, n: int = 3) -> DataFrame:
    """doc_id and fingerprint, as a signed number, of every row."""
    rows = docs.select("doc_id", "text")

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fingerprints(batch["text"], n).view(np.int64))], names=["doc_id", "fingerprint"])

    return rows.mapInArrow(fingerprinted, f"doc_id {dict(rows.dtypes)['doc_id']}, fingerprint long")


def agreements(bits: int) -> list[Column]:
    """What two fingerprints at most ``bits`` apart have in common: two of the ``bits`` + 2 parts, in at least one way."""
    parts = [sum(1 << int(bit) for bit in part) for part in np.array_split(np.arange(64), bits + 2)]
    masks = [one | other for one, other in combinations(parts, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return [F.struct(F.lit(i).alias("parts"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(signed)]


def connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows linked by (a, b) the label of the smallest row they are connected to."""
    while len(a):
        x, y = labels[a], labels[b]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def link_rows(blocks: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect all fingerprints of a block that are at most ``bits`` apart."""
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int16)
    order = np.lexsort((distances[:, 0], blocks))
    blocks, prints, distances = blocks[order], prints[order], distances[order]
    place = np.cumsum(np.concatenate([[0], blocks[1:] != blocks[:-1]])) * 256 + distances[:, 0]
    reach = np.searchsorted(place, place + bits, side="right") - np.arange(len(place)) - 1
    done, labels = np.concatenate([[0], np.cumsum(reach)]), np.arange(len(place))
    at = 0
    while at < len(place):
        end = max(at + 1, int(np.searchsorted(done, done[at] + STEP, side="right")) - 1)
        a = np.repeat(np.arange(at, end), reach[at:end])
        b = ragged(np.arange(at, end) + 1, reach[at:end])
        for distance in distances.T[1:]:
            near = np.abs(distance[a] - distance[b]) <= bits
            a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        connect(labels, a[near], b[near])
        at = end
    linked = labels != np.arange(len(labels))
    return prints[linked], prints[labels[linked]]


def similar_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough of them to connect all that are at most ``bits`` apart."""
    keyed = prints.select("fingerprint", F.explode(F.array(*agreements(bits))).alias("key"))
    keyed = stored(keyed.select("fingerprint", F.xxhash64("key").alias("block")), "blocks")
    sizes = keyed.groupBy("block").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("int"))
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    rows = keyed.join(sizes, "block").select("fingerprint", "block", F.explode(meetings).alias("meeting"))
    rows = stored(rows.select("fingerprint", F.xxhash64("block", "meeting").alias("block")), "blocks")
    tasks = 1 + rows.count() // TASK_ROWS

    def linked(task: pa.Table) -> pa.Table:
        a, b = link_rows(task["block"].to_numpy(), task["fingerprint"].to_numpy().view(np.uint64), bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # A stated number of partitions: little data, but much work on it.
    dealt = rows.withColumn("task", F.pmod("block", F.lit(tasks))).repartition(tasks, "task")
    return dealt.groupBy("task").applyInArrow(linked, "a long, b long")


def link_documents(docs: DataFrame, n: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; component_id is the smallest doc_id reachable by links.  A text of
    fewer than ``n`` words is one shingle.  Null texts and texts without words
    have fingerprint 0 and are linked like any other.  Repeated rows give
    repeated results; a null doc_id is the smallest only where there is no other.  Other columns
    are ignored, and an empty table gives no rows.
    """
    found = stored(fingerprint_documents(docs, n), "fingerprints")
    nodes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "fingerprints")
    labels = components(similar_fingerprints(nodes, bits)).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(labels, "fingerprint", "left").where("copies > 1 or label is not null").withColumn("label", F.coalesce("label", "fingerprint"))
    least = nodes.groupBy("label").agg(F.min("first").alias("component_id"))
    ids = nodes.join(least, "label").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
