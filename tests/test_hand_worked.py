"""Rules of the reports at their exact limits, with results worked out by hand."""

import datetime as dt

from wordtide.plans import feed_counts, feed_health, snapshot_reports, store_jobs
from wordtide.sources.tables import LINE_FEED_SCHEMA

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def after(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def save(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_lag_bands_at_their_limits(spark, tmp_path):
    lags = [-1, 0, 1, 5, 60, 600]
    rows = [(i, 1, after(lag), NOON, "a") for i, lag in enumerate(lags)] + [(9, 1, NOON, None, "a")]
    row = feed_health.feed_event_lateness_profile(spark, save(spark, tmp_path, "line_feed", rows, LINE_FEED_SCHEMA)).first()
    bands = ["no_time", "ahead", "under_1s", "s1_to_5", "s5_to_60", "m1_to_10", "over_10m"]
    assert [row[b] for b in bands] == [1] * 7 and row["max_lag_seconds"] == 600.0


def test_silence_is_longer_than_ten_minutes(spark, tmp_path):
    rows = [(i, 1, after(s), None, "a") for i, s in enumerate([0, 600, 1201])]
    got = feed_health.feed_silence_periods(spark, save(spark, tmp_path, "line_feed", rows, LINE_FEED_SCHEMA)).collect()
    assert [r["seconds"] for r in got] == [601]


def test_trending_needs_fifty_and_three_times(spark, tmp_path):
    hours = {"few": (1, 49), "fifty": (1, 50), "triple": (20, 60), "less": (21, 62)}
    rows = []
    for word, counts in hours.items():
        rows += [(len(rows) + h, 1, after(3600 * h), None, " ".join([word] * n)) for h, n in enumerate(counts)]
    got = feed_counts.trending_words(spark, save(spark, tmp_path, "line_feed", rows, LINE_FEED_SCHEMA)).collect()
    assert {"fifty", "triple"} == {r["word"] for r in got if r["hour_start"].hour == 13}


def test_reads_of_equal_time_follow_by_number(spark, tmp_path):
    reads = [(2, NOON, ["a b"]), (1, NOON, ["a"]), (1, NOON, ["a"]), (3, after(7200), ["b b"])]
    folder = save(spark, tmp_path, "snapshots", reads, "snapshot_id long, taken_at timestamp, texts array<string>")
    got = {(r["snapshot_id"], r["word"], r["delta"]) for r in snapshot_reports.snapshot_count_delta(spark, folder).collect()}
    assert got == {(1, "a", 1), (2, "b", 1), (3, "a", -1), (3, "b", 1)}


def test_lines_are_sorted_by_outcome(spark, tmp_path):
    texts = [None, "\t ", "simple", "x" * 1024, "x" * 1025]
    rows = [(i, 1, NOON, None, t) for i, t in enumerate(texts)] + [(3, 1, NOON, None, texts[3])]
    out = str(tmp_path / "out")
    row = feed_health.feed_line_validation(spark, save(spark, tmp_path, "line_feed", rows, LINE_FEED_SCHEMA), out).first()
    assert [row[c] for c in ["null_text", "blank", "excluded", "too_long", "kept", "copies"]] == [1] * 6
    assert {r["seq"] for r in spark.read.parquet(f"{out}/outcome=quarantined").collect()} == {0, 1, 4}


def test_only_selected_lines_are_counted(spark, tmp_path):
    folder = save(spark, tmp_path, "line_store", [(1, "a"), (2, "a b"), (3, "b"), (4, "b")], "id long, text string")
    got = store_jobs.selected_lines_word_count(spark, folder, lo=2, hi=3).collect()
    assert {tuple(r) for r in got} == {("a", 1), ("b", 2)}
