import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordtide.operators.counts import count_records, top_words, top_words_per_group, windowed_word_counts, word_counts
from wordtide.operators.tokens import exclude_line, tokenize
from wordtide.streaming.windows import print_line
from tests.test_text import java_split

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(ms):
    return BASE + dt.timedelta(milliseconds=ms)


def test_counts_add_up_and_keep_repeated_rows(spark):
    texts = ["a b a", "a b a", "", None, " ", "Kat kat, kat", "x\xa0y z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: r.frequency for r in word_counts(tokenize(df)).collect()}
    want = Counter(w for t in texts if t is not None for w in java_split(t))
    assert got == dict(want)


WINDOW_ROWS = [(0, "a b a"), (1000, "simple"), (2999, "simple a"), (3000, "a  Simple")]


@pytest.mark.parametrize(
    "size,want",
    [
        ("3 seconds", {(0, "a"): 3, (0, "b"): 1, (0, "simple"): 1, (3000, "a"): 1, (3000, ""): 1, (3000, "Simple"): 1}),
        ("2 seconds", {(0, "a"): 2, (0, "b"): 1, (2000, "a"): 2, (2000, "simple"): 1, (2000, ""): 1, (2000, "Simple"): 1}),
    ],
)
def test_tumbling_windows_after_line_filter(spark, size, want):
    df = spark.createDataFrame([(at(ms), t) for ms, t in WINDOW_ROWS], "ts timestamp, text string")
    counts = windowed_word_counts(tokenize(exclude_line(df), keep=["ts"]), "ts", size)
    got = {
        (int((r.window_start.timestamp() - BASE.timestamp()) * 1000), r.word): r.frequency for r in counts.collect()
    }
    assert got == want


def test_print_line(spark):
    df = spark.createDataFrame([("a", 3), ("", 1)], "word string, frequency bigint")
    assert [r.line for r in df.select(print_line().alias("line")).collect()] == ["word count print>(a,3)", "word count print>(,1)"]


def test_count_records_fail_beyond_int(spark):
    ok = spark.createDataFrame([("a", 2147483647)], "word string, frequency bigint")
    assert count_records(ok).first().frequency == 2147483647
    bad = spark.createDataFrame([("a", 2147483648)], "word string, frequency bigint")
    with pytest.raises(Exception):
        count_records(bad).collect()


def test_top_words_ties_and_groups(spark):
    counts = spark.createDataFrame(
        [(1, "b", 5), (1, "a", 5), (1, "c", 7), (1, "", 1), (2, "z", 1)], "g int, word string, frequency bigint"
    )
    assert [(r.rank, r.word) for r in top_words(counts.drop("g"), 3).collect()] == [(1, "c"), (2, "a"), (3, "b")]
    per = top_words_per_group(counts, ["g"], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.word) for r in per] == [(1, 1, "c"), (1, 2, "a"), (2, 1, "z")]
