"""Judge documents by how far their letters and common words diverge from ordinary prose.

Each text gives two histograms: of character classes, and of the commonest
words of its language.  Each is compared with a language reference by
Jensen-Shannon distance (0 for equal, 1 for disjoint).  Short texts have rough
histograms, so either test needs a least length.  Beside that stand counts of
repeated lines and words.  All of it is built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.source_mix import WORD_BREAK
from wordtide.llm.stored import computed

# Character classes and their shares in printed prose; all other characters have the rest.
CLASSES = {
    "lower": (r"[\p{Ll}\p{Lo}\p{M}]++", 0.79),
    "space": (r"[\x20\x09-\x0D]++", 0.155),
    "upper": (r"\p{Lu}++", 0.025),
    "mark": (r"[\p{P}&&[^#*%&@/\\_]]++", 0.024),
    "digit": (r"\p{Nd}++", 0.004),
    "symbol": (r"[\p{S}#*%&@/\\_]++", 0.001),
}
# The commonest words of each language and their share of running words in percent.
WORDS = {
    "de": {"die": 3.2, "der": 3.1, "und": 2.8, "in": 1.7, "den": 1.2, "von": 1.0, "zu": 1.0, "das": 1.0, "mit": 0.9, "ist": 0.9},
    "en": {"the": 6.0, "of": 3.0, "and": 2.8, "to": 2.6, "a": 2.2, "in": 2.0, "is": 1.1, "that": 1.1, "for": 0.9, "it": 0.9},
    "es": {"de": 5.5, "la": 3.6, "que": 2.9, "el": 2.8, "en": 2.5, "y": 2.5, "a": 1.9, "los": 1.6, "se": 1.1, "del": 1.1},
    "fr": {"de": 4.6, "la": 2.7, "le": 2.1, "et": 2.0, "les": 1.7, "des": 1.6, "en": 1.3, "un": 1.1, "du": 1.0, "une": 0.9},
}
# Common words are short, so longer ones are only counted together when references are learned.
COMMON, SHORT = 10, 4
MOST_CLASS_DISTANCE, LEAST_CHARS = 0.30, 200
MOST_WORD_DISTANCE, LEAST_WORDS = 0.40, 100


class Reference(NamedTuple):
    """Ordinary prose of a language: the share of each character class, then of other characters, and of the commonest words."""

    classes: list[float]
    words: dict[str, float]

    @property
    def most_if_fewer(self) -> float:
        """Bound of the word distance for texts with fewer common words than the reference.

        It is nine tenths of the distance of a text that has none of them.
        Texts with more common words may be further off.
        """
        rest = 1 - sum(self.words.values())
        return 0.9 * math.sqrt((1 - rest + math.log2(2 / (1 + rest)) + rest * math.log2(2 * rest / (1 + rest))) / 2)


PRINTED = {lang: Reference([*(share for _, share in CLASSES.values()), 0.001], {w: x / 100 for w, x in own.items()}) for lang, own in WORDS.items()}


def distance(shares: list[Column], reference: list[Column | float]) -> Column:
    """Jensen-Shannon distance, in bits, of two histograms that each sum to 1."""

    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = [half(p, q) + half(q, p) for p, q in zip(shares, (F.lit(q) if isinstance(q, float) else q for q in reference))]
    return F.sqrt(F.greatest(reduce(add, terms) / 2, F.lit(0.0)))


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more.

    The windows' hashes are sorted with their positions in the low bits, so
    equal windows become neighbours.
    """
    count = F.size(words)
    hashes = F.transform(F.sequence(F.lit(0), count - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    bits = F.ceil(F.log2(count + 1.0)).cast("int")
    keys = lambda hashes, bits: F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits) + i))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def places(sorted_keys: Column) -> Column:
        same = lambda k, other: F.call_function("shiftright", k, bits) == F.call_function("shiftright", other, bits)
        twice = F.filter(sorted_keys, lambda k, i: F.coalesce(same(k, F.get(sorted_keys, i + 1)), F.lit(False)) | F.coalesce(same(k, F.get(sorted_keys, i - 1)), F.lit(False)))
        return F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(mask)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(3).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    # transform over a one-element array binds a value once, for all its uses.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    return F.when(count < 3, F.lit(0).cast("long")).otherwise(once(keys(hashes, bits), lambda k: once(places(k), covered)))


def among(words: Column | str, chosen: Iterable[str]) -> Column:
    """The elements of ``words`` that are in ``chosen``."""
    return F.filter(words, lambda word: word.isin(list(chosen)))


def without_classes(rows: DataFrame, text: Column) -> tuple[DataFrame, list[Column]]:
    """``rows`` with ``text`` as __rest0 and what is left of it after each character class, and the lengths of these."""
    rows = rows.withColumn("__rest0", text)
    for i, (pattern, _) in enumerate(CLASSES.values()):  # each class is counted in what the ones before left
        rows = rows.withColumn(f"__rest{i + 1}", F.regexp_replace(f"__rest{i}", pattern, ""))
    return rows, [F.length(f"__rest{i}") for i in range(len(CLASSES) + 1)]


def class_shares(lengths: list[Column]) -> list[Column]:
    """Share of each character class, then of other characters, in a text."""
    return [n / F.greatest(lengths[0], F.lit(1)) for n in (*(a - b for a, b in zip(lengths, lengths[1:])), lengths[-1])]


def learn_references(docs: DataFrame, least_share: float = 0.02, blocks: int = 8) -> dict[str, Reference]:
    """A reference for every language that has ``least_share`` of all characters in ``docs`` (text and lang).

    A character class has its median share over the language's texts.  For
    common words, those of up to four characters, the texts are dealt into
    ``blocks`` by their content; a word has its median share over these, so one
    text in many copies counts in one block only.  A language with too little
    text to find ten such words, or none at all, keeps its reference of
    ``PRINTED``, if there is one.  Null texts and rows without a language are
    left out.

    At most 1 / ``least_share`` languages pass through the driver, with under
    1,000 words each.
    """
    named = docs.select("lang", "text").where("lang is not null and text is not null")
    rows, lengths = without_classes(named, F.col("text"))
    rows = rows.select("lang", computed(F.array(*lengths)).alias("lengths"))
    lengths = [F.col("lengths")[i] for i in range(len(lengths))]
    middle = [F.percentile_approx(F.when(lengths[0] >= LEAST_CHARS, share), 0.5, 1000).alias(f"share{i}") for i, share in enumerate(class_shares(lengths))]
    found = rows.groupBy("lang").agg(F.sum(lengths[0]).alias("chars"), *middle)
    found = found.withColumn("all_chars", F.sum("chars").over(Window.partitionBy()))  # one row a language
    classes = {r["lang"]: [r[f"share{i}"] for i in range(len(middle))] for r in found.where(F.col("chars") >= least_share * F.col("all_chars")).collect()}
    classes = {lang: [x / sum(own) for x in own] for lang, own in classes.items() if None not in own}

    texts = named.where(F.col("lang").isin(list(classes)))
    texts = texts.select("lang", computed(F.pmod(F.xxhash64("text"), F.lit(blocks))).alias("block"), F.split("text", WORD_BREAK).alias("words"))
    words = texts.select("lang", "block", F.explode("words").alias("word"))
    counts = words.groupBy("lang", "block", F.when(F.length("word") <= SHORT, F.col("word")).alias("word")).count()
    totals = counts.groupBy("lang", "block").agg(F.sum("count").alias("total"))
    often = counts.join(F.broadcast(totals), ["lang", "block"]).where(F.col("count") > 0.001 * F.col("total"))
    shares = F.sort_array(F.collect_list(F.col("count") / F.col("total")), asc=False)
    common = often.groupBy("lang", "word").agg(F.get(shares, F.lit(blocks // 2)).alias("share")).where("share is not null").collect()
    learned = {}
    for lang, own in classes.items():
        best = sorted((-r["share"], r["word"]) for r in common if r["lang"] == lang and any(map(str.isalpha, r["word"] or "")))[:COMMON]
        if len(best) == COMMON:
            learned[lang] = Reference(own, {word: -share for share, word in best})
    return PRINTED | learned


def measure(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """The counts, distances and verdicts of :func:`judge` as new columns, with the texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.withColumn("__words", F.array_remove(F.split(text, WORD_BREAK), ""))
    words = F.col("__words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({"n_words": F.size(words).cast("long"), "__lines": lines})
    rows = rows.withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
    rows, lengths = without_classes(rows, text)
    rows = rows.withColumns(
        {
            "word_chars": (lengths[0] - (lengths[1] - lengths[2])).cast("long"),
            "n_symbols": (F.length("__rest2") - F.length(F.regexp_replace("__rest2", r"[#*$%&|<>]++", ""))).cast("long"),
            "n_repeat_words": repeated_words(words),
        }
    )

    common = sorted({w for own in references.values() for w in own.words})
    rows = rows.withColumn("__common", among(words, common))
    hits = F.array(*(F.struct(F.size(among("__common", own.words)).alias("n"), F.lit(lang).alias("lang")) for lang, own in references.items()))
    rows = rows.withColumn("__lang", computed(F.array_max(hits)["lang"]))
    of_language = lambda value: F.create_map(*(F.lit(x) for lang, own in references.items() for x in (lang, value(own))))[F.col("__lang")]
    rows = rows.withColumn("class_distance", distance(class_shares(lengths), [of_language(lambda own: own.classes[i]) for i in range(len(lengths))]))

    found = F.size("__common")
    shares, reference = {}, {}
    for i in range(COMMON):
        word = of_language(lambda own: list(own.words)[i])
        shares[f"__share{i}"] = (found - F.size(F.array_remove("__common", word))) / F.greatest(F.col("n_words"), F.lit(1))
        reference[f"__reference{i}"] = of_language(lambda own: list(own.words.values())[i])
    rows = rows.withColumns(shares | reference)
    rows = rows.withColumns({"__shares": reduce(add, map(F.col, shares)), "__references": reduce(add, map(F.col, reference)), "__most_if_fewer": of_language(lambda own: own.most_if_fewer)})
    return rows.withColumn("word_distance", distance([*map(F.col, shares), 1 - F.col("__shares")], [*map(F.col, reference), 1 - F.col("__references")]))


def judge(docs: DataFrame, keep: list[str] | None = None, references: dict[str, Reference] = PRINTED) -> DataFrame:
    """The columns ``keep`` (by default doc_id) of every row of ``docs`` with its counts and verdict.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 50 words, or over half of them in repeated windows),
    kept, class_distance and word_distance.  ``kept`` is false if base_failed
    is true or a distance is above its bound in a text long enough to tell.
    ``references`` has ordinary prose by language, as :func:`learn_references`
    gives it.  The word test is left out for texts in a named language without a
    reference.  A null text counts as empty.  Columns of ``docs`` with a new
    column's name are dropped.  An empty table gives no rows.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"]
    keep = [c for c in keep or ["doc_id"] if c not in new]
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = measure(docs.select(*dict.fromkeys([*keep, "text"]), lang.alias("__named")), references)
    failed = (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words"))
    odd_letters = (F.length("text") >= LEAST_CHARS) & (F.col("class_distance") > MOST_CLASS_DISTANCE)
    known = F.coalesce(F.col("__named").isin(list(references)), F.lit(True))
    most = F.when(F.col("__shares") < F.col("__references"), F.col("__most_if_fewer")).otherwise(MOST_WORD_DISTANCE)
    odd_words = known & (F.col("n_words") >= LEAST_WORDS) & (F.col("word_distance") > most)
    rows = rows.withColumn("base_failed", failed)
    rows = rows.withColumn("kept", computed(~(failed | F.coalesce(odd_letters, F.lit(False)) | odd_words)))
    return rows.select(*keep, *new)
