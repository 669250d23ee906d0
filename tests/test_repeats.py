import datetime as dt
import random
import re

import pytest

from wordtide.operators.repeats import repeat_gaps
from wordtide.operators.tokens import drop_blank, tokenize
from wordtide.plans.repeat_reports import repeat_interval_history
from wordtide.sources.tables import LINE_FEED_SCHEMA
from wordtide.streaming.windows import gather_windows
from tests.test_text import java_split

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Lines as (seq, milliseconds after BASE, text).
F5 = [(0, 0, "a b a"), (1, 1999, "a"), (2, 3000, "   "), (3, 5000, "b a"), (4, 5999, "a c")]
F5_WANT = sorted([(0, 2, "a", 0), (1, 0, "a", 1), (3, 0, "b", 5), (3, 1, "a", 3), (4, 0, "a", 0)])


def brute_force(lines):
    """Every repeat by (time, seq, pos) with whole seconds since the previous sighting."""
    toks = []
    for seq, ms, text in lines:
        if text is None or not any(ch > " " for ch in text):
            continue
        for pos, w in enumerate(java_split(text)):
            toks.append((ms, seq, pos, w))
    toks.sort()
    last, out = {}, []
    for ms, seq, pos, w in toks:
        if w in last:
            out.append((seq, pos, w, int((ms - last[w]) / 1000)))
        last[w] = ms
    return sorted(out)


def frame(spark, lines):
    rows = [(s, BASE + dt.timedelta(milliseconds=ms), t) for s, ms, t in lines]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, text string")


def gaps(spark, lines, bucket_seconds):
    toks = tokenize(drop_blank(frame(spark, lines)), keep=["seq", "ts"], pos="pos")
    out = repeat_gaps(toks, "ts", bucket_seconds=bucket_seconds).collect()
    return sorted((r.seq, r.pos, r.word, r.gap_seconds) for r in out)


@pytest.mark.parametrize("bucket_seconds", [1, 2, 60])
def test_repeat_intervals_fixture(spark, bucket_seconds):
    assert brute_force(F5) == F5_WANT
    assert gaps(spark, F5, bucket_seconds) == F5_WANT


def test_repeat_intervals_random_against_brute_force(spark):
    rng = random.Random(3)
    lines, ms = [], 0
    for seq in range(300):
        ms += rng.choice([0, 1, 999, 1000, 1500, 4000, 65000])
        text = rng.choice([None, "", "  ", " ".join(rng.choice("abcde") for _ in range(rng.randint(1, 4)))])
        lines.append((seq, ms, text))
    rng.shuffle(lines)
    want = brute_force(lines)
    assert gaps(spark, lines, 1) == want
    assert gaps(spark, lines, 7) == want


def test_only_first_sightings_move_again(spark):
    """Lines that were gathered by hour aren't moved again as tokens, save the first of each word and hour."""
    times = [0, 5, 3_599, 3_600, 9_000]
    lines = spark.createDataFrame([(i, dt.datetime.fromtimestamp(t, dt.timezone.utc), "a b a") for i, t in enumerate(times)], "seq long, arrived_at timestamp, text string")
    tokens = tokenize(gather_windows(lines, "1 hour"), keep=["seq", "arrived_at", "window_start"], pos="pos")
    gaps = repeat_gaps(tokens, "arrived_at", bucket="window_start")
    assert gaps._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(word") == 1
    got = sorted((r["word"], r["seq"], r["pos"], r["gap_seconds"]) for r in gaps.collect())
    since = [5, 3_594, 1, 5_400]
    assert got == sorted([("a", i, 2, 0) for i in range(5)] + [(w, i, p, s) for i, s in enumerate(since, 1) for w, p in (("a", 0), ("b", 1))])


def test_history_moves_lines_instead_of_words(spark, tmp_path):
    """Only the first sighting of each word in a stretch of time moves as a word; odd lines and copies change nothing."""
    lines = [(i, 1_800_000 * i, "a b a") for i in range(9)]
    lines += [(20, 500, None), (21, 500, " \t "), (22, 700, " a"), (23, 90_000_000, "a c"), (24, 90_000_000, "c")]
    rows = [(s, None if s % 2 else 1, BASE, BASE + dt.timedelta(milliseconds=ms), t) for s, ms, t in lines]
    rows += [rows[3], rows[3], (25, 1, BASE, None, "a b")]
    spark.createDataFrame(rows, LINE_FEED_SCHEMA).write.parquet(str(tmp_path / "line_feed.parquet"))
    gaps = repeat_interval_history(spark, str(tmp_path))
    assert sorted((r.seq, r.pos, r.word, r.gap_seconds) for r in gaps.collect()) == brute_force(lines)
    plan = repeat_interval_history(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange hashpartitioning\((.+?)#\d+L?, \d+\)", plan)) == {"window_start", "word"}


@pytest.mark.parametrize("text_bytes, windows", [(2_000, 1), (1_500_000, 4)])
def test_windows_are_joined_while_they_are_small(spark, text_bytes, windows):
    times = [BASE + dt.timedelta(hours=h) for h in range(4)]
    lines = spark.createDataFrame([(t, "x" * text_bytes) for t in times], "arrived_at timestamp, text string")
    assert gather_windows(lines, "1 hour").select("window_start").distinct().count() == 4
    assert gather_windows(lines, "1 hour", join=True).select("window_start").distinct().count() == windows
