"""Find and redact personal data in texts with built-in column functions only.

Strict patterns find email and IP addresses, payment cards and international
phone numbers; these always count.  Looser generators then propose further
spans that may overlap: local phone numbers, addresses written to dodge
robots, and credentials.  Gradient-boosted trees weigh each proposal's format
and the words around it, and those above a calibrated threshold count too.
The trees are fitted on labelled sentences and run as column expressions.

Long texts are searched in pieces, cut where no pattern can match across, so
the time grows with the length of a text and not with its square.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.stored import computed

DIGITS = r"[^0-9]"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, DIGITS, "")


# Kind: what a text must contain, the pattern, and what a match must pass.  Possessive
# repeats and look-behinds match the same spans as plain ones but never in quadratic time.
STRICT: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
    "card": (r"(?:[0-9][ -]?){13}[0-9]", r"[0-9](?:[ -]?[0-9])++", lambda m: F.length(digits(m)).between(14, 19) & F.call_function("luhn_check", digits(m))),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(10, 15)),
}
LOOSE = {
    "email": (r"(?i)[\[({] ?at ?[\])}]", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[\[({] ?at ?[\])}] ?[a-z0-9-]++(?: ?(?:[\[({] ?dot ?[\])}]|\.) ?[a-z0-9-]++)++"),
    "phone": (r"[0-9][ )./-]{1,2}[0-9]", r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,5}(?![0-9A-Za-z])"),
    "secret": (r"[:=]", r"(?i)(?<![a-z])(?:api[_-]?key|access[_-]?key|token|secret|password|passwd|pwd)[\"']? {0,2}[:=] {0,2}[\"']?[^\s\"']{6,}+"),
}
# At least 4000 characters, up to a line's end or a space between words or a word and a number.
PIECE = r"(?s).{4000,}?(?:\n|(?<=[A-Za-z]) (?=[A-Za-z0-9])|(?<=[0-9]) (?=[A-Za-z]))|.+"
KINDS = ["email", "ip", "card", "phone", "secret"]
SPAN = "struct<start:int,kind:int,end:int,value:string>"
CALLS, COUNTS = r"(?i)(?:phone|call|tel|mobil|fax|dial|contact|ring|text)", r"(?i)(?:order|invoice|isbn|page|ref|version|serial|part|score|date|year|item|room|case)"
FEATURES = ["digits", "separators", "groups", "length", "varied", "bracket", "calls", "counts", "kind"]


def spans(text: Column, kind: str, trigger: str, pattern: str) -> Column:
    """All matches of ``pattern``, left to right, with their code point positions."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(found.alias("value"), F.slice(gaps, 2, F.greatest(F.size(gaps) - 1, F.lit(0))).alias("gap"))
    start = F.struct(F.length(gaps[0]).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def step(seen: Column, x: Column) -> Column:
        end = seen["at"] + F.length(x["value"])
        span = F.struct(seen["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct((end + F.length(x["gap"])).alias("at"), F.array_append(seen["out"], span).alias("out"))

    return F.when(text.rlike(trigger), F.aggregate(steps, start, step, lambda seen: seen["out"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def strict_spans(text: Column) -> Column:
    return F.concat(*(F.filter(spans(text, kind, trigger, pattern), lambda s: check(s["value"])) for kind, (trigger, pattern, check) in STRICT.items()))


def described(text: Column) -> Column:
    """Every loose proposal with its features."""
    proposals = F.concat(*(spans(text, kind, *patterns) for kind, patterns in LOOSE.items()))

    def features(s: Column) -> Column:
        value, before = s["value"], F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
        numbers = {
            "digits": F.length(digits(value)),
            "separators": F.length(F.regexp_replace(value, r"[^ ./-]", "")),
            "groups": F.size(F.split(value, r"[^0-9A-Za-z]+")),
            "length": F.length(value),
            "varied": F.size(F.array_distinct(F.split(value, ""))),
            "bracket": value.contains("(").cast("int"),
            "calls": before.rlike(CALLS).cast("int"),
            "counts": before.rlike(COUNTS).cast("int"),
            "kind": s["kind"],
        }
        return F.struct(s.alias("span"), *(x.cast("double").alias(name) for name, x in numbers.items()))

    return F.transform(proposals, features)


def labelled_sentences(count: int = 1200, seed: int = 5) -> list[tuple[str, float]]:
    """Invented sentences with one proposal each, and 1 if it is personal data."""
    rng = random.Random(seed)
    number = lambda *sizes: ["".join(rng.choice("0123456789") for _ in range(n)) for n in sizes]
    word = lambda n=7: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(3, n)))
    key = lambda: "".join(rng.choice("0123456789abcdefABCDEFxyz") for _ in range(rng.randint(16, 44)))
    makers = [
        (1, lambda: f"{rng.choice(['call me at', 'phone', 'Tel', 'my mobile is', 'fax:', word()])} ({number(3)[0]}) {'-'.join(number(3, 4))}"),
        (1, lambda: f"{rng.choice(['call', 'phone:', 'contact', 'dial'])} {rng.choice(' -.').join(number(3, 3, 4))}"),
        (1, lambda: f"{word()} tel. {' '.join(number(4, 3, 3))}"),
        (1, lambda: f"{word()} {word()} [at] {word()} [dot] com"),
        (1, lambda: f"{word()}.{word()} (at) {word()}.{word(4)}"),
        (1, lambda: f"{word()} {rng.choice(['token', 'api_key', 'password', 'secret'])} {rng.choice('=:')} \"{key()}\""),
        (0, lambda: f"{rng.choice(['order', 'invoice', 'ref', 'serial', word()])} {rng.choice('-/ ').join(number(*rng.choice([(4, 2), (2, 5), (3, 3), (4, 4), (5, 5)])))}"),
        (0, lambda: f"{rng.choice(['on', 'since', 'date', word()])} {'-'.join(number(4, 2, 2))}"),
        (0, lambda: f"ISBN {'-'.join(number(3, 2, 5, 3))}"),
        (0, lambda: f"{word()} {rng.choice(['score', 'page', 'part', word()])} {' '.join(number(2, 2, 3))}"),
        (0, lambda: f"the {rng.choice(['token', 'password', 'secret', 'key'])}: {rng.choice(['remember', 'nothing', 'forgotten', 'patience', 'required', 'string'])} {word()}"),
        (0, lambda: f"{word()} version {'.'.join(number(2, 2, 3))}"),
    ]
    return [(make() + f" {word()} {word()}.", float(label)) for label, make in (makers[i % len(makers)] for i in range(count))]


@lru_cache(maxsize=1)
def fitted_trees(precision: float = 0.98) -> tuple[tuple, float]:
    """Boosted trees as nested tuples, and the least margin that keeps ``precision`` on held-out sentences."""
    spark = SparkSession.active()
    sentences = spark.createDataFrame(labelled_sentences(), "text string, label double").coalesce(1)
    rows = sentences.select("label", F.explode(described(F.col("text"))).alias("f")).select("label", *(F.col("f")[x].alias(x) for x in FEATURES))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("label", "features", (F.rand(3) < 0.3).alias("held")).cache()
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where("not held"))

    def unpack(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), unpack(node.leftChild()), unpack(node.rightChild())

    trees = tuple((weight, unpack(tree.rootNode())) for weight, tree in zip(model.treeWeights, model._java_obj.trees()))
    scored = model.transform(rows.where("held")).select(vector_to_array("rawPrediction")[1].alias("margin"), "label").collect()
    rows.unpersist()
    ranked, right, least = sorted(((r["margin"], r["label"]) for r in scored), reverse=True), 0.0, float("inf")
    for seen, (margin, label) in enumerate(ranked, 1):
        right += label
        if right / seen >= precision:
            least = margin
    return trees, least


def margin(features: Column, trees: tuple) -> Column:
    """The trees' weighted votes."""

    def grow(node: tuple | float) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, threshold, left, right = node
        return F.when(features[FEATURES[feature]] <= threshold, grow(left)).otherwise(grow(right))

    return sum((grow(tree) * weight for weight, tree in trees), F.lit(0.0))


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with two arrays of (start, kind, end, value): ``strict`` and ``spans``, all by start and kind, and ``redacted``.

    ``kind`` indexes KINDS; positions count code points, ``end`` exclusive.
    ``spans`` holds the strict ones and the chosen proposals, which may overlap
    them, save those that lie within a strict one.  ``redacted`` is the text with
    all of them replaced by their kind.  A null text has no spans and stays
    null.  Columns of these names are replaced.  An empty table gives no rows.
    """
    trees, least = fitted_trees()
    pieces = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(PIECE), F.lit(0))

    def proposed(text: Column) -> Column:
        return F.struct(text.alias("text"), F.sort_array(strict_spans(text)).alias("strict"), described(text).alias("proposals"))

    def chosen(piece: Column) -> Column:
        likely = F.transform(F.filter(piece["proposals"], lambda f: margin(f, trees) >= least), lambda f: f["span"])
        within = lambda s: F.exists(piece["strict"], lambda t: (t["start"] <= s["start"]) & (s["end"] <= t["end"]))
        return F.struct(piece["text"].alias("text"), piece["strict"].alias("strict"), F.sort_array(F.concat(piece["strict"], F.filter(likely, lambda s: ~within(s)))).alias("spans"))

    rows = docs.withColumn("spans", computed(F.transform(pieces, proposed)))
    rows = rows.withColumn("spans", computed(F.transform("spans", chosen)))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    further = lambda seen, p: F.struct((seen["at"] + F.length(p["text"])).alias("at"), F.array_append(seen["starts"], seen["at"]).alias("starts"))
    starts = F.aggregate("spans", begin, further, lambda seen: seen["starts"])

    def in_text(name: str) -> Column:
        moved = lambda s, at: F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end"), s["value"].alias("value"))
        return F.flatten(F.zip_with("spans", starts, lambda p, at: F.transform(p[name], lambda s: moved(s, at))))

    redacted = F.when(F.col("text").isNotNull(), F.array_join(F.transform("spans", lambda p: redact(p["text"], p["spans"])), ""))
    return rows.withColumns({"strict": in_text("strict"), "redacted": redacted, "spans": in_text("spans")})


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become the first one's."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, s: Column) -> Column:
        before = F.substring(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        new = F.when(s["start"] >= seen["at"], F.array(before, names[s["kind"]])).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["parts"], new).alias("parts"))

    end = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(text)
