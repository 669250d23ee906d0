import datetime as dt
import os
import tempfile

import pytest

from wordtide.operators.counts import word_counts
from wordtide.operators.tokens import tokenize
from wordtide.plans.store_jobs import append_to_table
from wordtide.plans.store_reports import TOKEN_PROJECTION_SQL, TOKEN_TOTALS_SQL, register_token_view
from wordtide.sources.lines import literal_lines, stamp_snapshot


def test_token_view_projection_and_totals(spark):
    lines = literal_lines(spark, ["the tide turns", "low tide"])
    register_token_view(tokenize(lines, weight="frequency"))
    tokens = sorted(tuple(r) for r in spark.sql(TOKEN_PROJECTION_SQL).collect())
    assert tokens == [("low", 1), ("the", 1), ("tide", 1), ("tide", 1), ("turns", 1)]
    totals = sorted(tuple(r) for r in spark.sql(TOKEN_TOTALS_SQL).collect())
    assert totals == [("low", 1), ("the", 1), ("tide", 2), ("turns", 1)]


def test_append_counts_twice_keeps_both_runs(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "word_count_sum")
    counts = word_counts(tokenize(literal_lines(spark, ["rain", "wind and rain and rain"])))
    first = append_to_table(counts, path).collect()
    assert sorted((r.word, r.frequency) for r in first) == [("and", 2), ("rain", 3), ("wind", 1)]
    assert all(r.create_time is not None for r in first)
    assert dict(spark.read.parquet(path).dtypes)["frequency"] == "int"
    assert append_to_table(counts, path).count() == 6


def test_append_fails_beyond_int_range_and_writes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "word_count_sum")
    big = spark.createDataFrame([("a", 2**31)], "word string, frequency bigint")
    with pytest.raises(Exception):
        append_to_table(big, path)
    assert not os.path.exists(path) or not [n for n in os.listdir(path) if n.endswith(".parquet")]


def test_snapshot_stamp_is_one_time_for_all_lines(spark):
    at = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    stamped = stamp_snapshot(literal_lines(spark, ["a", "b", None]), at).collect()
    assert {r.ts.timestamp() for r in stamped} == {at.timestamp()}
