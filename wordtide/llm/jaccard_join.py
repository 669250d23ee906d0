"""Link documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

1. Documents with equal sets become one node, known by a 64-bit digest.
2. Min-hash bands suggest which nodes may be linked; a chain of suggestions
   makes a group.  Two sets of exactly 0.8 share no band with a probability of
   about 1 in 10 million, and far less above.
3. Each group is joined exactly by signature trees: leaves are sets, inner
   nodes hold the OR of their bitmaps and their range of sizes, and a pair of
   tree nodes is passed over when its largest possible overlap is too small.
   Links found so far save the comparison of sets that are connected already.
4. Groups over 256 nodes are dealt to several tasks, each with one common
   node.  Sets that this leaves outside the group's main component are then
   compared with all others, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import MIX, hash_strings, mix, ngram_hashes, slices, split_words
from wordtide.llm.components import components
from wordtide.llm.stored import stored

HASHES, BAND, LAYOUTS = 64, 4, 4
BLOCK = 256
BITMAP = 4096
FILTER_BITS = 26
FIRST_BANDS = 4
STEP = 1 << 14


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every lower-cased text, one text after the other, and where each starts.

    A text of fewer than ``n`` words has its whole sequence as the one n-gram.
    """
    words = split_words(texts, lower=True)
    if not len(words.codes):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes = hash_strings(words.vocabulary)[words.codes]
    grams, counts = ngram_hashes(hashes, n), words.counts
    sets = []
    for start, count in zip(words.starts[:-1].tolist(), counts.tolist()):
        if count >= n:
            sets.append(np.unique(grams[start : start + count - n + 1]))
        else:
            sets.append(ngram_hashes(hashes[start : start + count], count)[:1] + np.uint64(count))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])


def digests(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set; 0 for the empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets * MIX), dtype=np.uint64)])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def bands(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of min-hash bands: 64 smallest hashes per non-empty set, grouped by fours in four different ways."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.empty((HASHES, len(starts) - 1), np.uint64)
    for k, factor in enumerate(factors):
        spread = sets * factor
        spread ^= spread >> np.uint64(32)
        least[k] = np.minimum.reduceat(spread, starts[:-1])
    keys = []
    for layout in range(LAYOUTS):
        for band in rng.permutation(HASHES).reshape(-1, BAND):
            key = np.full(least.shape[1], len(keys) + 1, np.uint64)
            for k in band:
                key = mix(key * MIX + least[k])
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def sketches(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, size of the n-gram set, and for non-empty sets the digest and the band keys."""
    rows = docs.select("doc_id", "text")

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, starts = shingle_sets(batch["text"], n)
            sizes = np.diff(starts)
            full = sizes > 0
            keys = bands(sets, np.append(starts[:-1][full], starts[-1])) if full.any() else np.empty((0, 0), np.int64)
            ends = np.concatenate([[0], np.cumsum(full * keys.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests(sets, starts), mask=~full), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["doc_id", "size", "digest", "bands"],
            )

    return rows.mapInArrow(sketched, f"doc_id {dict(rows.dtypes)['doc_id']}, size long, digest long, bands array<long>")


def sets_of(docs: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """digest and set of the documents in ``nodes``, once each.

    A bitmap of fixed size (8 MB) keeps most other sets out of the shuffle.
    """
    slot = F.col("digest").bitwiseAND((1 << FILTER_BITS) - 1)
    marked = nodes.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(digest & 63 as int))").alias("bit"))
    found = marked.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, starts = shingle_sets(batch["text"], n)
            keys = digests(sets, starts)
            places = keys & ((1 << FILTER_BITS) - 1)
            wanted = np.flatnonzero((np.diff(starts) > 0) & ((sent.value[places >> 6] >> (places & 63)) & 1 > 0))
            _, first = np.unique(keys[wanted], return_index=True)
            wanted = wanted[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[wanted]), pa.array([sets[starts[i] : starts[i + 1]].tobytes() for i in wanted], pa.binary())], names=["digest", "grams"]
            )

    sets = docs.select("text").mapInArrow(matching, "digest long, grams binary")
    return sets.join(nodes.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])


class SignatureTree:
    """Sets in a binary tree; every node has the OR of its bitmaps, its sizes' range and its slack.

    Slack is the most elements that a set below has beyond its number of bits,
    so two nodes overlap in at most their common bits plus the lesser slack.
    """

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITMAP), bool)
        for row, own in zip(bits, sets):
            row[(own % np.uint64(BITMAP)).astype(np.int64)] = True
        sizes = np.array([len(x) for x in sets])
        low, high, slack = sizes, sizes, sizes - bits.sum(axis=1)
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), low, high, slack)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, slack = self.levels[-1]
            at = np.arange(0, len(low), 2)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Leaf pairs a < b that bitmaps and sizes leave possible; both trees are walked down a level at a time."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            ok = np.concatenate([self.possible(level, a[i : i + STEP], b[i : i + STEP], percent) for i in range(0, len(a), STEP)] or [np.empty(0, bool)])
            a, b = a[ok], b[ok]
            if level:
                below = [(2 * a + i, 2 * b + j) for i in (0, 1) for j in (0, 1)]
                a, b = (np.concatenate(side) for side in zip(*below))
                ok = (a <= b) & (b < len(self.levels[level - 1][1]))
                a, b = a[ok], b[ok]
        return a[a < b], b[a < b]

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set under a and one under b can reach the similarity."""
        maps, low, high, slack = self.levels[level]
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(slack[a], slack[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return overlap * (100 + percent) >= percent * (low[a] + low[b])


def find_links(sets: list[np.ndarray], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that reach the similarity, enough of them to connect all that are linked.

    Sets with equal ``labels`` are known to be connected.
    """
    root = {label: label for label in labels}

    def top(label: int) -> int:
        while root[label] != label:
            root[label] = label = root[root[label]]
        return label

    links = []
    for a, b in zip(*(x.tolist() for x in SignatureTree(sets).pairs(percent))):
        x, y = top(labels[a]), top(labels[b])
        if x != y:
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                root[x] = y
                links.append((a, b))
    return links


def link_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the digests of each block; ``blocks`` has block, digest, label and grams."""

    def linked(block: pa.Table) -> pa.Table:
        digest, first = np.unique(block["digest"].to_numpy(), return_index=True)
        sets = [np.frombuffer(x, np.uint64) for x in block["grams"].take(pa.array(first)).to_pylist()]
        links = np.array(find_links(sets, block["label"].to_numpy()[first].tolist(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": digest[links[:, 0]], "b": digest[links[:, 1]]})

    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A stated number of partitions: little data, but much work on it.
    return blocks.repartition(tasks, "block").groupBy("block").applyInArrow(linked, "a long, b long")


def shared_bands(keyed: DataFrame) -> DataFrame:
    """Links (a, b) from every node of ``keyed`` (node, band) to the smallest one with the same band."""
    centers = keyed.groupBy("band").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("center < last")
    return keyed.join(centers, "band").where("node != center").select(F.col("node").alias("a"), F.col("center").alias("b"))


def suggested_groups(found: DataFrame) -> DataFrame:
    """digest and group for every digest that a chain of shared bands connects with another.

    The first few bands connect most near copies.  The others then see each
    group found so far as one node, so a large group takes a few links for each
    of its documents, not one for each of their bands.
    """
    rows = found.where("digest is not null").select(F.col("digest").alias("node"), "bands")
    first = stored(components(shared_bands(rows.select("node", F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("band")))), "groups")
    rest = rows.join(first, "node", "left").select(F.coalesce("label", "node").alias("node"), F.explode(F.slice("bands", FIRST_BANDS + 1, LAYOUTS * HASHES)).alias("band"))
    further = components(shared_bands(rest)).toDF("label", "group")
    nodes = rows.select("node").distinct().join(first, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = nodes.join(further, "label", "left").select(F.col("node").alias("digest"), F.coalesce("group", "label").alias("group"))
    members = groups.groupBy("group").agg(F.count("*").alias("count")).where("count > 1")
    return groups.join(members, "group")


def similar_nodes(docs: DataFrame, found: DataFrame, n: int, percent: int) -> DataFrame:
    """node and label for every digest that is linked with another."""
    groups = suggested_groups(found)
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    nodes = groups.select("digest", "group", parts.alias("parts"))
    nodes = stored(nodes.join(sets_of(docs, nodes, n), "digest"), "gram-sets")
    part = F.pmod(F.xxhash64("digest"), "parts").cast("int")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)

    own = F.explode(F.when(F.col("digest") == F.col("group"), everywhere).otherwise(F.array(part)))
    blocks = nodes.select("digest", "grams", F.col("digest").alias("label"), "group", own.alias("part"))
    links = stored(link_blocks(blocks.withColumn("block", F.struct("group", "part")), percent), "links")
    labels = components(links)
    large = nodes.where("parts > 1").join(labels.withColumnRenamed("node", "digest"), "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    main = large.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    apart = large.join(main, "group").where("label != main").drop("main")
    slots = apart.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("digest", F.lit(1)), "slots").cast("int")
    all_slots = F.sequence(F.lit(0), F.col("slots") - 1)
    rows = ["digest", "grams", "label", "group"]
    left = large.join(slots, "group").select(*rows, part.alias("part"), F.explode(all_slots).alias("slot"))
    right = apart.join(slots, "group").select(*rows, F.explode(everywhere).alias("part"), slot.alias("slot"))
    more = stored(link_blocks(left.union(right).withColumn("block", F.struct("group", "part", "slot")), percent), "links")
    return labels if more.isEmpty() else components(links.union(more))


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Two documents are linked when 100 * common n-grams >= ``percent`` * all
    their n-grams; component_id is the smallest id reachable by links.  A text
    without words has no n-grams and is linked with nothing, not even its like.
    Repeated rows give repeated results.  Null ids are kept and are never the
    smallest unless a component has no other.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), "text")
    found = stored(sketches(docs, n), "sketches")
    classes = found.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    labels = similar_nodes(docs, found, n, percent).withColumnRenamed("node", "digest")
    classes = classes.join(labels, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    least = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    ids = classes.join(least, "label").select("digest", "component_id")
    return found.join(ids, "digest", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
