"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target number of words.  All its documents are taken
whole as many times as fit; what is left is drawn by order sampling.  Each
document has an inclusion probability, so that the expected words are those left.  A
document's rank is its random odds divided by its inclusion odds, and the
lowest ranks are taken until the words reach the target.  A document too long
for what is left is passed over.  The draw depends only on the document, so
reruns agree, and it needs no list of documents: a few ranges of ranks per
source decide.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.stored import computed, stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
BINS = 1024
FULL_LENGTH = 512
NEAR = 0.005


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")).cast("long")


def chance(doc_id: Column, text: Column) -> Column:
    """A random number between 0 and 1 that depends on the document alone."""
    return (F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def weight(size: Column) -> Column:
    """How likely a document is drawn, against one of 512 words or more: short texts teach less per repeat."""
    return 0.5 + F.least(size, F.lit(FULL_LENGTH)) / (2.0 * FULL_LENGTH)


def inclusion_scale(words: list[tuple[float, int]], left: float) -> float:
    """What turns weights into inclusion probabilities that draw ``left`` words on average.

    ``words`` has the number of words of each weight.  Documents whose
    probability would exceed 1 are certain, and the others share the rest.
    """
    shared = sum(own * count for own, count in words)
    for own, count in sorted(words, reverse=True):
        if left * own <= shared:
            break
        left -= count
        shared -= own * count
    return left / shared if shared > 0 else math.inf


def rank(chance: Column, size: Column, scale: Column) -> Column:
    """Random odds over inclusion odds, brought to 0..1 without changing the order; 0 for certain documents."""
    included = F.least(scale * weight(size), F.lit(1.0))
    random, odds = chance * (1 - included), (1 - chance) * included
    return F.coalesce(F.try_divide(random, random + odds), F.lit(1.0))


def targets(sizes: dict[str | None, int], weights: tuple[int, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take of each source: ``share`` of all words by weight, none above ``most`` times its size.

    Sources are weighted in order of code points, null last.
    """
    names = sorted((x for x in sizes if x is not None), key=lambda x: [ord(c) for c in x]) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, out = share * sum(sizes.values()), list(names), {}
    while open_names:
        unit = left / sum(weight[x] for x in open_names)
        full = [x for x in open_names if weight[x] * unit > most * sizes[x]]
        if not full:
            return out | {x: weight[x] * unit for x in open_names}
        for x in full:
            out[x] = most * sizes[x]
            left -= out[x]
            open_names.remove(x)
    return out


def small_table(spark: SparkSession, rows: list[tuple], **kinds: pa.DataType) -> DataFrame:
    """A table of known size, so that a join with it needs no shuffle while it is small."""
    columns = zip(*rows) if rows else [()] * len(kinds)
    return spark.createDataFrame(pa.table({name: pa.array(x, kind) for x, (name, kind) in zip(columns, kinds.items())}))


def draw(ranks: DataFrame, wanted: dict[str | None, float], near: dict[str | None, float]) -> dict[str | None, list[dict[str, float]]]:
    """Ranges of ranks per source whose documents have about as many words as ``wanted``.

    ``ranks`` has source, size and rank.  Documents are taken by rank up to
    the first that would exceed what is left; the draw goes on behind it with
    documents that fit, until at most ``near`` words are left or none fits.
    It ends with one that exceeds it after all if that comes nearer.
    """
    spark, ranges, options = ranks.sparkSession, {name: [] for name in wanted}, {name: [] for name in wanted}
    todo = {name: (-1.0, math.inf, float(left)) for name, left in wanted.items() if left > 0}
    while todo:
        kinds = dict(source=pa.string(), after=pa.float64(), most=pa.float64(), left=pa.float64())
        rows = same_source(ranks, small_table(spark, [(name, *own) for name, own in todo.items()], **kinds)).where("rank > after and size <= most")
        # The bin of ranks in which the words exceed what is left, then the rank within it.
        bins = rows.groupBy("source", F.floor(F.col("rank") * BINS).alias("bin")).agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        bins = bins.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("bin")))
        exceeds = F.when(F.col("upto") > F.col("left"), F.struct("bin", (F.col("upto") - F.col("words")).alias("below")))
        found = {r["source"]: r for r in bins.groupBy("source").agg(F.sum("words").alias("words"), F.min(exceeds).alias("edge")).collect()}
        edges = [(name, r["edge"]["bin"], r["edge"]["below"]) for name, r in found.items() if r["edge"]]
        edge = same_source(rows, small_table(spark, edges, source=pa.string(), bin=pa.int64(), below=pa.int64())).where(F.floor(F.col("rank") * BINS) == F.col("bin"))
        edge = edge.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.first("below").alias("below"), F.first("left").alias("left"))
        upto = F.col("below") + F.sum("words").over(Window.partitionBy("source").orderBy("rank"))
        first = edge.withColumn("upto", upto).where("upto > left").groupBy("source").agg(F.min(F.struct("rank", "upto", "words")).alias("first"))
        first = {r["source"]: r["first"] for r in first.collect()} if edges else {}
        for name, (after, most, left) in list(todo.items()):
            del todo[name]
            if name in first:
                rank, upto, words = first[name]
                options[name].append((upto - left, [*ranges[name], {"after": after, "last": rank, "most": most}]))
                left -= upto - words
                ranges[name].append({"after": after, "last": math.nextafter(rank, -1.0), "most": most})
                if left > near[name]:
                    todo[name] = (rank, left, left)
            elif name in found:
                left -= found[name]["words"]
                ranges[name].append({"after": after, "last": 1.0, "most": most})
            options[name].append((left, list(ranges[name])))
    return {name: min(own, key=lambda x: x[0])[1] if own else [] for name, own in options.items()}


def plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size, target, copies (whole ones for all), scale (of inclusion probabilities) and ranges (of ranks that get one more).

    The sizes of the sources and the result pass through the driver: at most
    a number for each of 512 lengths per source, never one per document.
    """
    size = word_count(F.col("text"))
    slim = docs.select("source", computed(size).alias("size"), chance(F.col("doc_id"), F.col("text")).alias("chance"))
    slim = stored(slim.where("size > 0"), "chances")
    sizes = {r["source"]: 0 for r in docs.select("source").distinct().collect()}
    lengths = defaultdict(list)
    for r in slim.groupBy("source", weight(F.col("size")).alias("weight")).agg(F.sum("size").alias("words")).collect():
        lengths[r["source"]].append((r["weight"], r["words"]))
    sizes |= {name: sum(words for _, words in own) for name, own in lengths.items()}
    goal = targets(sizes, weights, share, most)
    copies = {name: int(goal[name] // total) if total else 0 for name, total in sizes.items()}
    left = {name: goal[name] - copies[name] * total for name, total in sizes.items()}
    scales = {name: inclusion_scale(lengths[name], left[name]) for name in sizes}
    ranks = same_source(slim, small_table(docs.sparkSession, list(scales.items()), source=pa.string(), scale=pa.float64()))
    ranges = draw(ranks.select("source", "size", rank(F.col("chance"), F.col("size"), F.col("scale")).alias("rank")), left, {name: NEAR * x for name, x in goal.items()})
    kind = pa.list_(pa.struct({name: pa.float64() for name in ("after", "last", "most")}.items()))
    rows = [(name, total, goal[name], copies[name], scales[name], ranges[name]) for name, total in sizes.items()]
    return small_table(docs.sparkSession, rows, source=pa.string(), source_size=pa.int64(), target=pa.float64(), copies=pa.int64(), scale=pa.float64(), ranges=kind)


def same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, with null equal to null."""
    right = right.withColumnRenamed("source", "other_source")
    return left.join(right, left["source"].eqNullSafe(right["other_source"]), how).drop("other_source")


def mix_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with size, source_size, target, and repeats: how often the mix takes the document.

    ``docs`` has doc_id, text and source; columns of the new names are
    replaced.  A null source is a source of its own.  Texts without words are
    not taken.  Rows equal in doc_id and text are taken equally often.
    """
    new = ["size", "source_size", "target", "repeats"]
    rows = docs.drop(*new).withColumn("size", computed(word_count(F.col("text"))))
    joined = same_source(rows, sources.select("source", "source_size", "target", F.col("copies").alias("__copies"), F.col("scale").alias("__scale"), F.col("ranges").alias("__ranges")))
    joined = joined.withColumn("__rank", computed(rank(chance(F.col("doc_id"), F.col("text")), F.col("size"), F.col("__scale"))))
    drawn = F.exists("__ranges", lambda own: (F.col("__rank") > own["after"]) & (F.col("__rank") <= own["last"]) & (F.col("size") <= own["most"]))
    return joined.withColumn("repeats", computed(F.when(F.col("size") > 0, F.col("__copies") + drawn.cast("long")).otherwise(0))).drop("__copies", "__scale", "__ranges", "__rank")
