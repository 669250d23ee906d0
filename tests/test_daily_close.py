"""Closing days one by one, again, and after an interruption."""

import datetime as dt

import pytest

from wordtide.plans import daily_close
from wordtide.sinks import versioned
from wordtide.sinks.daily import read_days

SCHEMA = "seq long, feed_id long, arrived_at timestamp, text string"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


# Lines made up for the test.
ROWS = [
    (1, 1, at(1), "a b"), (1, 1, at(1), "a b"), (2, 2, at(1, 23), None), (3, 1, at(2), "a c c"),
    (4, 1, at(4, 5), " "), (5, 2, at(5), "b b d"), (6, 2, at(5, 1), None), (6, 2, at(5, 1), None),
]
FIGURES = {
    (1, 2, 1, 1, 2, 2, 2, "a"),
    (2, 1, 0, 0, 3, 2, 1, "c"),
    (4, 1, 0, 0, 0, 0, 0, None),
    (5, 2, 1, 1, 3, 2, 1, "b"),
}


def state(spark, root):
    """The contents of all four tables."""
    lost = read_days(spark, f"{root}/lost", daily_close.LOST_SCHEMA).select("seq", "copies")
    counts = read_days(spark, f"{root}/counts", daily_close.COUNTS_SCHEMA).select("day", "word", "frequency")
    figures = read_days(spark, f"{root}/figures", daily_close.FIGURES_SCHEMA)
    figures = figures.selectExpr("day(day)", "lines", "copies", "lost_lines", "tokens", "distinct_words", "new_words", "top_word")
    return [sorted(map(tuple, t.collect()), key=str) for t in (lost, counts, figures, versioned.read_latest(spark, f"{root}/totals"))]


def test_days_closed_together_or_one_by_one(spark, tmp_path, monkeypatch):
    feed = spark.createDataFrame(ROWS, SCHEMA)
    daily_close.close_days(feed, str(tmp_path / "once"))
    once = state(spark, tmp_path / "once")
    assert once[0] == [(2, 0), (6, 1)] and set(once[2]) == FIGURES
    assert once[3] == [("a", 2), ("b", 3), ("c", 2), ("d", 1)]

    root = str(tmp_path / "daily")
    daily_close.close_days(feed, root, dt.date(2025, 3, 1))
    with monkeypatch.context() as broken:  # stopped before the last step
        broken.setattr(versioned, "commit_version", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_close.close_days(feed, root, dt.date(2025, 3, 4))
    for day in (2, 3, 4, 5, 5):
        daily_close.close_days(feed, root, dt.date(2025, 3, day))
    assert state(spark, root) == once
    late = feed.union(spark.createDataFrame([(9, 1, at(2), "late")], SCHEMA))
    daily_close.close_days(late, root)
    assert state(spark, root) == once
