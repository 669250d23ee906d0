"""Passages with changed, added and missing words, and repeats within a document."""

import random

import pytest

from tests.llm.helpers import documents
from wordtide.llm import repeated_passages


def fresh(rng, n):
    return [str(rng.random()) for _ in range(n)]


@pytest.mark.parametrize("length", [60, 90, 150])
def test_changed_passages_are_found(spark, length):
    rng, texts, changes = random.Random(length), [], ["replaced", "inserted", "deleted", "none"] * 40
    for change in changes:
        passage = fresh(rng, length)
        copy, middle = list(passage), length // 2
        copy[middle : middle + (change in ("replaced", "deleted"))] = fresh(rng, change in ("replaced", "inserted"))
        texts += [" ".join(fresh(rng, 70) + passage + fresh(rng, 30)), " ".join(fresh(rng, 20) + copy + fresh(rng, 90))]
    rows = repeated_passages.find(documents(spark, *texts)).collect()
    found = {r["doc_id"] // 2 for r in rows if r["end"] - r["start"] >= length - 2 and (r["start"], r["other_start"]) == (20, 70)}
    assert all(r["doc_id"] == r["other_id"] + 1 and r["doc_id"] % 2 for r in rows)
    for change in set(changes):
        cases = [i for i, x in enumerate(changes) if x == change]
        assert sum(i in found for i in cases) >= (0.9 if change != "none" else 1) * len(cases), change


def test_repeats_within_a_document(spark):
    rng = random.Random(3)
    passage = fresh(rng, 60)
    text = " ".join(fresh(rng, 10) + passage + fresh(rng, 80) + passage + fresh(rng, 5) + passage)
    rows = {tuple(r) for r in repeated_passages.find(documents(spark, "a b", text, " ".join(fresh(rng, 300)))).collect()}
    assert rows == {(1, 150, 210, 1, 10), (1, 215, 275, 1, 10)}


def test_unrelated_stretches_around_a_stock_line(spark):
    rng = random.Random(4)
    line = fresh(rng, 42)
    texts = [" ".join(fresh(rng, rng.randrange(60)) + line + fresh(rng, 60)) for _ in range(60)]
    assert repeated_passages.find(documents(spark, *texts, None, "")).count() == 0
    assert repeated_passages.find(documents(spark)).count() == 0
