"""Echoes between feeds against brute force."""

import datetime as dt
import random

from wordtide.operators.echoes import find_echoes

BASE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_echoes_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(seq, rng.randrange(1, 4), rng.randrange(0, 40_000, 50), rng.choice(["a", "a", "b", None])) for seq in range(600)]
    rows += [(1000, 1, 50_000, "c"), (1001, 2, 53_600, "c"), (1002, 3, 57_201, "c"), (1003, 3, 57_201, "d"), (1004, 2, 57_201, "d")]
    frame = spark.createDataFrame([(s, f, BASE + dt.timedelta(seconds=t), x) for s, f, t, x in rows], "seq long, feed_id long, arrived_at timestamp, text string")
    expected, ordered = set(), sorted(rows, key=lambda r: (r[2], r[0]))
    for i, (seq, feed, at, text) in enumerate(ordered):
        source = next((r for r in ordered[:i] if r[3] == text and text and r[1] != feed and at - r[2] <= 3600), None)
        if source:
            expected.add((seq, feed, source[0], source[1], at - source[2]))
    assert {tuple(r) for r in find_echoes(frame).collect()} == expected and len(expected) > 300
