"""Language model, classifier, page text, source mix and packing."""

import os
import random
import time
import zlib
from itertools import groupby
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.helpers import documents, prose
from wordtide.llm import language_model, main_text, packing, quality_model, source_mix

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_lattice_sums_over_all_segmentations():
    pieces, counts = ["▁", "a", "b", "ab", "▁a", "▁ab"], np.array([5, 4, 3, 2, 6, 1, 7.0])
    lattice = language_model.Lattice(pieces, counts)
    p = dict(zip(pieces, (counts + 0.1) / (counts + 0.1).sum()))
    expected = p["▁"] * p["a"] * p["b"] + p["▁"] * p["ab"] + p["▁a"] * p["b"] + p["▁ab"]
    assert np.isclose(lattice(pa.array(["ab"]))[0], log10(expected))


def test_long_words_equal_short_ones_and_take_linear_time():
    rng = random.Random(4)
    pieces = ["<s>", "▁", *"ab中文", "ab", "▁a", "中文", "文中文", "aba"]
    lattice = language_model.Lattice(pieces, np.arange(len(pieces) + 1.0))
    words = ["".join(rng.choices("ab中文é𝒳", k=30)) for _ in range(40)]
    together, alone = lattice(pa.array(words)), np.array([lattice(pa.array([w]))[0] for w in words])
    assert np.allclose(together, alone, rtol=1e-12)  # 40 words of a length go together, one goes piece by piece
    counts = np.array([rng.randrange(1, 9) for _ in words], float)
    ((_, points),) = language_model.same_length(pa.array(words))
    assert np.allclose(lattice.expected(points, counts), sum(lattice.expected(p[None], c[None]) for p, c in zip(points, counts)))
    start = time.perf_counter()
    assert lattice(pa.array(["中文中" * 100_000]))[0] < -10_000 and time.perf_counter() - start < 20


def test_text_score_is_the_sum_over_its_words_and_end(spark):
    """Against segmentations listed one by one, with the pieces' probabilities taken from the model."""
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    texts = ["the cat sat", "a cat", "the 中文 the", None]
    docs = documents(spark, *texts)
    lattice = language_model.learn_pieces(language_model.count_words(docs, F.lit(True)), model, 1)
    vocabulary = language_model.segmenter(model)
    known = {vocabulary.id_to_piece(int(i)): 10 ** (log / np.log(10)) for i, log in zip(lattice.ids, lattice.logs)}

    def probability(word: str) -> float:
        if not word:
            return 1.0
        byte = np.exp(len(word[0].encode()) * lattice.unseen) if word[0] not in known else 0.0
        return byte * probability(word[1:]) + sum(known[word[:k]] * probability(word[k:]) for k in range(1, len(word) + 1) if word[:k] in known)

    scores = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.lit(True), model).collect()}
    for i, text in enumerate(texts):
        assert np.isclose(scores[i], sum(log10(probability("▁" + w)) for w in (text or "").split()) + lattice.end)


def test_base_scores(spark):
    texts = ["B a a", "a c", None, "d a", ""]
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = {r["doc_id"]: r for r in language_model.score(documents(spark, *texts), F.col("doc_id") < 3, model).collect()}
    count, total, distinct = {"a": 3, "b": 1, "c": 1, "": 3}, 8, 4
    for i, text in enumerate(texts):
        tokens = (text or "").lower().split() + [""]
        base = sum(log10((count.get(t, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert np.isclose(rows[i]["base_score"], base) and rows[i]["score"] < 0
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(tokens), sum(t in count for t in tokens), total)


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(7)
    texts = [" ".join(w + "$$" * (i % 2) for w in prose(rng, 60).split()) for i in range(200)] + [None]
    docs = documents(spark, *texts)
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "1 - doc_id % 2 as label")
    rows = quality_model.score(docs, quality_model.train(docs, labels)).collect()
    assert len(rows) == 201 and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in rows if 120 <= r["doc_id"] < 200)


def test_text_after_elements_without_an_end_tag():
    texts = lambda page: [text for text, _ in main_text.leaf_blocks(page)]
    for tag in ('<svg viewBox="0 0 1 1"/>', "<select><option>", "<canvas>"):
        assert texts(f"<p>One.</p>{tag}<p>Two.</p>") == ["One.", "Two."]
        name = tag[1:].split()[0].strip("/>").split(">")[0]
        assert texts(f"<p>One.</p>{tag}<p>Two.</p><{name}>no</{name}><p>Three.</p>") == ["One.", "Two.", "Three."]
    assert texts("<p>One.</p><math/><object data=x><p>Two.</p>") == ["One.", "Two."]
    assert texts("<p>One.</p><svg><svg>no</svg>no</svg><p>Two.</p>") == ["One.", "Two."]
    assert texts("<p>One.</p><script>if (a) b = '<p>Two.</p>'") == ["One."]


def test_formulas_and_replacement_text_are_inline():
    page = "<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding=tex>x=1</annotation></math> and <object data=y>a chart</object>.</p>"
    assert [text for text, _ in main_text.leaf_blocks(page)] == ["So x=1 and a chart."]


def test_page_blocks_on_unseen_pages(spark):
    field = main_text.trained_field()
    right = [(text.startswith(main_text.MARK)) == bool(label) for page in main_text.training_pages(60, seed=8) for blocks in [main_text.leaf_blocks(page)] for (text, _), label in zip(blocks, field.decode([f for _, f in blocks]))]
    assert sum(right) > 0.98 * len(right)
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One  <b>two</b>\n three.</p></article><footer>© site</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert [tuple(r) for r in main_text.extract(rows).orderBy("page_id").collect()] == [(1, "u", "A & B\nOne two three.", 20), (2, None, "", 0), (3, "v", "", 0)]


def test_targets_are_reshared():
    assert source_mix.targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 1.5, 2.0) == {"a": 20, "b": 295 * 2 / 3, None: 295 / 3}


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    docs = documents(spark, *(prose(rng, rng.randrange(20)) for _ in range(3000)), None)
    mixed = source_mix.mix_sources(docs, source_mix.plan(docs))
    rows = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"), F.max("repeats").alias("most")).collect()
    assert len(rows) == 2 and all(abs(r["taken"] - r["target"]) < 30 and r["most"] <= 2 for r in rows)


def test_documents_are_drawn_by_their_inclusion_probabilities(spark):
    """Half of the words are drawn; texts of 512 words or more are twice as likely as the shortest."""
    rng = random.Random(13)
    texts = [prose(rng, n) for n in [600] * 1500 + [3] * 3000]
    docs = documents(spark, *texts).withColumn("source", F.lit("a"))
    plan = source_mix.plan(docs)
    rows = source_mix.mix_sources(docs, plan).groupBy((F.col("size") > 512).alias("long")).agg(F.avg(F.col("repeats") - 1).alias("drawn")).collect()
    drawn, scale = {r["long"]: r["drawn"] for r in rows}, plan.first()["scale"]
    weight = lambda size: 0.5 + min(size, 512) / 1024
    assert abs(sum(n * size * min(1, scale * weight(size)) for n, size in ((1500, 600), (3000, 3))) - 0.5 * 909_000) < 1
    assert abs(drawn[True] - scale) < 0.01 and abs(drawn[False] - scale * weight(3)) < 0.03


def test_inclusion_of_certain_documents():
    scale = source_mix.inclusion_scale([(0.5, 100), (1.0, 100)], 160)
    assert scale == 1.2 and min(1, scale) * 100 + 0.5 * scale * 100 == 160
    assert source_mix.inclusion_scale([(0.5, 100), (1.0, 100)], 30) == 0.2


def test_mix_passes_over_documents_that_are_too_long(spark):
    rng = random.Random(12)
    texts = [prose(rng, 4000), prose(rng, 2500), *(prose(rng, rng.randrange(1, 60)) for _ in range(400))]
    rows = [(i, text, source) for source in ("a", "b", "c") for i, text in enumerate([*texts, texts[5], None, " "])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, source_mix.plan(docs))
    rows = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"), F.max("repeats").alias("most")).collect()
    assert len(rows) == 3 and all(abs(r["taken"] - r["target"]) <= 0.01 * r["target"] and r["most"] <= 2 for r in rows)


def test_pieces_rebuild_every_document(spark):
    rng = random.Random(10)
    texts = [None, "", " ", "a  b \n c\n \nd   ", "don't stop<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>  c <|endoftext", "naïve  　x 12345!!", "x" * 5000, *(prose(rng, rng.randrange(1, 900)) for _ in range(60))]
    rows = packing.pack(documents(spark, *texts), packing.byte_bpe_encoder(TOKENIZERS)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    by_doc = lambda r: (r["doc_id"], r["start"])
    for doc, pieces in groupby(sorted(rows, key=by_doc), lambda r: r["doc_id"]):
        ids, at = np.array(tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for piece in pieces:
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            at += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"] : at].tobytes())
        assert at == len(ids)
    for _, pieces in groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        used = 0
        for piece in pieces:
            assert piece["offset"] == used
            used += piece["length"]
        assert used <= 2048
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
