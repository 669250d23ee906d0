import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.test_text import java_split
from wordtide.plans.sink_reports import latest_per_word, reconcile
from wordtide.plans.totals import incremental_count, merge_counts, upsert_totals
from wordtide.sinks import versioned

LINES = [(1, "a b a"), (2, ""), (3, " "), (5, "Kat kat"), (8, "a\xa0b"), (9, "a  b"), (12, "b")]


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, text string")


def totals_of(df):
    return {r.word: r.frequency for r in df.collect()}


def test_incremental_runs_equal_one_count_even_after_a_failed_run(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="inc-"), "state")
    want = Counter(w for _, t in LINES for w in java_split(t))
    incremental_count(spark, lines_frame(spark, LINES[:2]), root)
    # A run that wrote its data but died before committing leaves no visible trace.
    half = lines_frame(spark, LINES[:5]).where(F.col("id") > 2)
    half.write.parquet(os.path.join(root, "v=00000002-leftover"))
    incremental_count(spark, lines_frame(spark, LINES[:5]), root)
    incremental_count(spark, lines_frame(spark, LINES[:5]), root)
    got = incremental_count(spark, lines_frame(spark, LINES), root)
    assert totals_of(got) == dict(want)
    assert versioned.latest_commit(spark, root)["high_water"] == 12


def test_latest_per_word_prefers_timed_rows_then_ids(spark):
    def t(s):
        return dt.datetime(2025, 3, 1, 0, 0, s, tzinfo=dt.timezone.utc)

    sink = spark.createDataFrame(
        [(1, "a", 5, t(1)), (2, "a", 6, None), (3, "a", 7, t(1)), (4, "b", 1, None), (5, "b", 2, None), (6, "A", -3, t(0))],
        "id bigint, word string, frequency int, create_time timestamp",
    )
    got = {r.word: (r.frequency, r.id) for r in latest_per_word(sink).collect()}
    assert got == {"a": (7, 3), "b": (2, 5), "A": (-3, 6)}


def test_merge_and_reconcile(spark):
    target = spark.createDataFrame(
        [("a", 1, dt.datetime(2025, 1, 1)), ("old", 4, dt.datetime(2025, 1, 2))], "word string, frequency bigint, create_time timestamp"
    )
    source = spark.createDataFrame([("a", 3), ("new", 2)], "word string, frequency bigint")
    merged = {r.word: (r.frequency, r.updated) for r in merge_counts(target, source).collect()}
    assert merged == {"a": (3, True), "old": (4, False), "new": (2, True)}
    diff = {r.word: (r.stored_frequency, r.counted_frequency) for r in reconcile(target, source).collect()}
    assert diff == {"a": (1, 3), "old": (4, None), "new": (None, 2)}


def test_upsert_twice_gives_same_frequencies(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ups-"), "totals")
    initial = spark.createDataFrame([("a", 1, None), ("z", 9, None)], "word string, frequency bigint, create_time timestamp")
    source = spark.createDataFrame([("a", 3), ("b", 2)], "word string, frequency bigint")
    first = {r.word: r.frequency for r in upsert_totals(spark, root, source, initial).collect()}
    second = {r.word: r.frequency for r in upsert_totals(spark, root, source).collect()}
    assert first == second == {"a": 3, "b": 2, "z": 9}
