"""SimHash links and graph components against brute force."""

import random
import re

import numpy as np
import xxhash

from tests.llm.helpers import WORD, documents, prose
from wordtide.llm import simhash
from wordtide.llm.components import components


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(nodes, linked):
    """The smallest node that each can reach."""
    label = {x: x for x in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {x: low if y == high else y for x, y in label.items()}
    return label


def test_documents_equal_brute_force(spark):
    rng, texts = random.Random(1), [None, "", " \t", "One", "one", "One two", "a b c", "É é  x"]
    for _ in range(8):
        words = prose(rng, 300).split()
        for _ in range(8):
            texts.append("  ".join(words))
            words[rng.randrange(300)] = "Z" + str(rng.random())
    prints = [fingerprint(t) for t in texts]
    expected = reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert len(set(expected.values())) not in (1, len(texts))
    rows = simhash.link_documents(documents(spark, *texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}
    assert simhash.link_documents(documents(spark, "x").where("false")).count() == 0


def test_large_blocks_are_cut_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng, prints = random.Random(2), set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(50):
            prints.add(value)
            for _ in range(rng.choice([1, 3, 3, 4])):
                value ^= 1 << rng.randrange(64)
    signed = [int(x) for x in np.array(sorted(prints), np.uint64).view(np.int64)]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    links = simhash.similar_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 3)
    found = {r["node"]: r["label"] for r in components(links).collect()}
    assert {x: found.get(x, x) for x in signed} == reachable(signed, near)


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 3), (3, 7)]
    found = {r["node"]: r["label"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
