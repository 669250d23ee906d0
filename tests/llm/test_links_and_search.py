"""Near copies, repeated passages and vector search against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.helpers import documents, prose
from wordtide.llm import jaccard_join, repeated_passages, vector_search


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)  # groups of several blocks on little data
    rng, texts = random.Random(4), [None, "", "  ", "", "Solo", "solo", "a b"]
    for _ in range(6):
        words = prose(rng, 80).split()
        for _ in range(12):  # a drifting chain: the ends are no longer similar
            texts.append(" ".join(words))
            words[rng.randrange(80)] = "new" + str(rng.random())
    rows = jaccard_join.link_documents(documents(spark, *texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(smallest_reachable(texts)))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(shingles(t)) for i, t in enumerate(texts)}


def test_passages_of_fifty_words(spark):
    rng = random.Random(5)
    fresh = lambda n: " ".join(str(rng.random()) for _ in range(n))
    passage, short = fresh(55), fresh(40)
    texts = [f"{fresh(80)} {passage} {fresh(30)}", f"{passage} {fresh(10)}", f"{fresh(70)} {short}", f"{short} {fresh(70)}", None, f"{fresh(200)} {passage}"]
    rows = {tuple(r) for r in repeated_passages.find(documents(spark, *texts)).collect()}
    assert rows == {(1, 0, 55, 0, 80), (5, 200, 255, 0, 80)}


def test_every_copy_of_a_passage_is_found(spark):
    rng = random.Random(7)
    fresh = lambda n: " ".join(str(rng.random()) for _ in range(n))
    passage = fresh(60)
    part = " ".join(passage.split()[5:45])  # stands alone before the passage
    texts = [f"{fresh(9)} {passage}", f"{part} {fresh(60)} {passage} {fresh(70)} {passage}"]
    rows = {tuple(r) for r in repeated_passages.find(documents(spark, *texts)).collect()}
    assert rows == {(1, 100, 160, 0, 9), (1, 230, 290, 0, 9)}


def test_passages_longer_than_what_the_first_document_has(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join(str(rng.random()) for _ in range(n))
    texts, expected = [], set()
    for i in range(0, 90, 3):
        line, more = fresh(40), fresh(15)
        texts += [f"{fresh(30)} {line} {fresh(30)}", f"{fresh(20)} {line} {more} {fresh(30)}", f"{line} {more} {fresh(30)}"]
        expected.add((i + 2, 0, 55, i + 1, 20))
    assert {tuple(r) for r in repeated_passages.find(documents(spark, *texts)).collect()} == expected


def test_top_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 60)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-40, 41, (300, 24)) * (rng.random(24) > 0.5) + rng.integers(-3, 4, (300, 24))
    vectors[7] = vectors[9]  # a tie
    rows = [(i, [float(x) / 256 for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (950, [float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("terms"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.search(frame, F.col("vec_id") % 50 == 0).collect()}
    expected = {}
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(best)}
    assert found == expected
