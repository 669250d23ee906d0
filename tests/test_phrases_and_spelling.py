"""Recurring phrases and spelling corrections against brute force over small made-up words."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from wordtide.operators.phrases import recurring_phrases
from wordtide.operators.spelling import suggest_corrections


def test_phrases_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)
    saying = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(60)]
    texts += ["\t".join(["x", *saying[: 40 - i % 3], "y " * i]) for i in range(7)] + ["a  a a a a a a", "", " ", "b"] + ["same line"] * 5
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    holding = defaultdict(set)
    for i, text in enumerate(texts):
        words = text.split()
        for a in range(len(words)):
            for b in range(a + 2, len(words) + 1):
                holding[tuple(words[a:b])].add(i)
    lines = {p: len(ids) for p, ids in holding.items() if len(ids) >= 5}
    covered = {(q[s : s + n], lines[q]) for q in lines for n in range(2, len(q)) for s in range(len(q) - n + 1)}
    expected = {(" ".join(p), len(p), n) for p, n in lines.items() if (p, n) not in covered}
    assert {tuple(r) for r in recurring_phrases(frame, str(tmp_path / "phrases")).collect()} == expected
    assert max(n for _, n, _ in expected) > 38


def test_no_phrases_in_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, text string")
    assert recurring_phrases(empty, str(tmp_path / "phrases")).count() == 0


def one_slip(a: str, b: str) -> bool:
    changed = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if b in changed or a in {b[:i] + b[i + 1 :] for i in range(len(b))}:
        return True
    differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y] if len(a) == len(b) else []
    return len(differ) == 1 or any(j == i + 1 and a[i] == b[j] and a[j] == b[i] and len(differ) == 2 for i, j in pairwise(differ))


def test_corrections_equal_brute_force(spark):
    rng = random.Random(5)
    counts = Counter({"".join(rng.choices("abé𝒳", k=rng.randrange(3, 7))): rng.choice([1, 2, 30, 200, 200, 5000]) for _ in range(500)})
    counts |= {"ab1bb": 1, "abab.": 1, "abbb ": 1, "": 9000}
    expected, letters = set(), {w for w in counts if len(w) >= 4 and w.isalpha()}
    for word in letters:
        better = [(-counts[c], c) for c in letters if counts[c] >= 100 * counts[word] and one_slip(word, c)]
        if better:
            expected.add((word, counts[word], min(better)[1], -min(better)[0]))
    found = suggest_corrections(spark.createDataFrame(list(counts.items()), "word string, frequency long"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 50
