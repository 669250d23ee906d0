"""Runs of repeated words against brute force."""

import random

import numpy as np

from tests.llm.helpers import documents
from wordtide.llm import periodic_runs


def runs_of(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= max(period, least - period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def texts():
    rng = random.Random(3)
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 700, ["a", "b"] * 40 + ["a"] * 30)
    one, two = ["a"], ["a", "b"]
    for _ in range(11):
        one, two = two, two + one
    yield two  # Fibonacci words have as many runs as any
    for _ in range(150):
        words = [rng.choice("ab" if rng.random() < 0.3 else "abcdefgh") for _ in range(rng.randrange(1, 300))]
        for _ in range(rng.randrange(4)):
            at, period = rng.randrange(len(words)), rng.randrange(1, 120)
            part = words[at : at + period] * 4
            words[at:at] = part[: rng.randrange(len(part) + 1)]
        yield words


def test_runs_equal_brute_force(spark):
    cases = list(texts())
    rows = periodic_runs.mark_runs(documents(spark, *(" ".join(x) for x in cases)).coalesce(1)).collect()
    for row, words in zip(sorted(rows), cases, strict=True):
        expected = runs_of(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == expected, words
        dropped = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["n_words"] == len(words)


def test_long_text_of_two_long_periods():
    rng = np.random.default_rng(4)
    part = rng.integers(0, 50_000, 70_001)
    words = np.concatenate([rng.integers(50_000, 60_000, 1234), part, part, part[:5], rng.integers(70_000, 80_000, 99)])
    found = [x.tolist() for x in periodic_runs.find_runs(words, len(words), 12)]
    assert found == [[1234], [1234 + 140_007], [70_001]]


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, " x\tx\n" * 9, 1, "a"), (1, None, 2, "b"), (1, None, 2, "b")], "doc_id long, text string, runs int, collapsed string")
    rows = [(r["doc_id"], len(r["runs"]), r["collapsed"]) for r in periodic_runs.mark_runs(odd).collect()]
    assert sorted(rows, key=str) == [(1, 0, ""), (1, 0, ""), (None, 1, "x")]
    assert periodic_runs.mark_runs(odd.where("false")).count() == 0
