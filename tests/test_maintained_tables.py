"""The search index, the restated daily counts and the count history on small built tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from wordtide.operators import search_index
from wordtide.plans import restatement
from wordtide.plans.sink_reports import count_history, counts_as_of
from wordtide.sinks.versioned import latest_commit
from wordtide.sources.tables import LINE_FEED_SCHEMA


def at(day, hour=0, second=0):
    return dt.datetime(2025, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)


def test_search_reads_one_shelf(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search_index, "LINES_PER_SHELF", 20)
    monkeypatch.setattr(search_index, "ROWS_PER_FILE", 100)
    lines = [(i, f"all w{i % 97} w{i % 89} w{i % 89}") for i in range(1000)] + [(1000, "all "), (1001, "all")]
    path = str(tmp_path / "index")
    search_index.write_index(spark.createDataFrame(lines, "id long, text string"), path)
    rows = search_index.read_index(spark, path).collect()
    assert len(rows) == sum(len(set(text.split())) for _, text in lines)
    assert all(r["weight"] == 0 for r in rows if r["word"] == "all")

    found = search_index.lines_with(spark, path, ["w88"])
    expected = {i: text.split().count("w88") for i, text in lines if "w88" in text.split()}
    rarity = math.log(1003 / (len(expected) + 1))
    assert {r["id"]: (r["frequency"], round(r["weight"], 9)) for r in found.collect()} == {i: (n, round(n * rarity, 9)) for i, n in expected.items()}
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    read = scan.metrics().apply("numFiles").value()
    assert read * 10 <= len(spark.read.parquet(path).inputFiles())

    best = search_index.best_lines(spark, path, ["w5", "w7", "absent"], 3).collect()
    score = lambda text: sum(r["weight"] for r in rows if r["id"] == text and r["word"] in ("w5", "w7"))
    assert [r["id"] for r in best] == sorted({r["id"] for r in rows}, key=lambda i: (-round(score(i), 9), i))[:3]
    assert search_index.lines_with(spark, path, []).count() == 0


def test_only_days_with_late_lines_are_replaced(spark, tmp_path):
    root = str(tmp_path / "counts")

    def lines(*rows):
        return restatement.dated_lines(spark.createDataFrame([(i, 1, arrived, sent, text) for i, arrived, sent, text in rows], LINE_FEED_SCHEMA))

    first = [(1, at(1, 5), at(1, 5), "a b"), (2, at(2, 5), at(2, 5), "a"), (3, at(3, 5), at(3, 5), "a"), (3, at(3, 5), at(3, 5), "a"), (4, at(3, 6), None, "a")]
    assert restatement.publish_days(lines(*first), root) == ["2025-03-01", "2025-03-02", "2025-03-03"]
    assert restatement.restate_days(lines(*first), root).count() == 0
    before = latest_commit(spark, root)
    late = first + [(5, at(3, 0), at(1, 23), "a c"), (5, at(3, 0), at(1, 23), "a c"), (6, at(9), at(2, 1), " "), (7, at(2, 0), at(1, 1), "c")]
    changed = {tuple(r) for r in restatement.restate_days(lines(*late), root).collect()}
    assert changed == {(dt.date(2025, 3, 1), "a", 1, 2), (dt.date(2025, 3, 1), "c", 0, 2)}
    after = latest_commit(spark, root)
    assert [day for day, run in after["runs"].items() if before["runs"][day] != run] == ["2025-03-01"]
    counts = {tuple(r) for r in restatement.read_days(spark, root, restatement.COUNTS_SCHEMA).select("day", "word", "frequency").collect()}
    assert counts == {(dt.date(2025, 3, 1), "a", 2), (dt.date(2025, 3, 1), "b", 1), (dt.date(2025, 3, 1), "c", 2), (dt.date(2025, 3, 2), "a", 1), (dt.date(2025, 3, 3), "a", 1)}
    assert restatement.restate_days(lines(*late), root).count() == 0
    assert latest_commit(spark, root) == after


def test_periods_of_a_count(spark):
    rows = [(1, "a", 5, at(1)), (2, "a", 5, at(2)), (4, "a", 7, at(3)), (3, "a", 9, at(3)), (5, "a", 5, at(4)), (6, "a", 1, None), (7, "A", -3, at(2))]
    history = count_history(spark.createDataFrame(rows, "id long, word string, frequency int, create_time timestamp"))
    periods = {(w, a and a.day, b and b.day, n) for w, a, b, n in history.collect()}
    assert periods == {("a", 1, 3, 5), ("a", 3, 4, 7), ("a", 4, None, 5), ("A", 2, None, -3)}
    as_of = lambda time: dict(map(tuple, counts_as_of(history, F.lit(time)).collect()))
    assert [as_of(at(1)), as_of(at(2, 23)), as_of(at(3)), as_of(at(9))] == [{"a": 5}, {"a": 5, "A": -3}, {"a": 7, "A": -3}, {"a": 5, "A": -3}]
    assert as_of(at(1) - dt.timedelta(seconds=1)) == {}
