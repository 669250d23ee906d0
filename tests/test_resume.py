"""Streams that stop and go on, and reports whose input grows."""

import datetime as dt

import pytest

from wordtide.operators.repeats import repeat_gaps
from wordtide.plans import models, stream_jobs
from wordtide.sources.tables import LINE_FEED_SCHEMA
from wordtide.streaming.sources import text_line_stream

UTC = dt.timezone.utc
NOON = dt.datetime(2025, 3, 1, 12, tzinfo=UTC)


def land(spark, folder, *lines):
    """Add lines (seq, seconds after noon, text) as a file of the feed."""
    rows = [(seq, 1, NOON + dt.timedelta(seconds=s), None, text) for seq, s, text in lines]
    spark.createDataFrame(rows, LINE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/line_feed.parquet")


def test_flushed_run_refuses_new_rows(spark, tmp_path):
    land(spark, tmp_path, (1, 0, "a"))
    stream_jobs.feed_windowed_word_count(spark, str(tmp_path), work_dir=str(tmp_path / "run"))
    land(spark, tmp_path, (2, 9, "b"))
    with pytest.raises(ValueError, match="flush=False"):
        stream_jobs.feed_windowed_word_count(spark, str(tmp_path), work_dir=str(tmp_path / "run"))


def test_second_ingest_adds_only_new_rows(spark, tmp_path):
    out = str(tmp_path / "clean")
    land(spark, tmp_path, (1, 0, "a"))
    assert stream_jobs.feed_line_ingest(spark, str(tmp_path), out).count() == 1
    land(spark, tmp_path, (2, 9, "b"))
    assert {r["text"] for r in stream_jobs.feed_line_ingest(spark, str(tmp_path), out).collect()} == {"a", "b"}


def test_running_totals_go_on(spark, tmp_path):
    run = str(tmp_path / "run")
    land(spark, tmp_path, (1, 0, "a a"))
    stream_jobs.sql_running_word_totals(spark, str(tmp_path), run)
    land(spark, tmp_path, (2, 9, "a b"))
    totals = stream_jobs.sql_running_word_totals(spark, str(tmp_path), run)
    assert {tuple(r) for r in totals.collect()} == {("a", 3), ("b", 1)}


def test_only_line_feeds_cut_text_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.txt").write_bytes(b"x\ry\nz\n")
    query = text_line_stream(spark, str(tmp_path / "in")).writeStream.format("memory").queryName("cut_lines").start()
    query.processAllAvailable()
    query.stop()
    assert {r["text"] for r in spark.table("cut_lines").collect()} == {"x\ry", "z"}


def test_gaps_cross_empty_buckets(spark):
    rows = [(1, 0, NOON, "a"), (2, 0, NOON + dt.timedelta(seconds=200), "a"), (3, 0, NOON + dt.timedelta(seconds=203), "a"), (4, 0, NOON, "b")]
    tokens = spark.createDataFrame(rows, "seq long, pos int, at timestamp, word string")
    assert {(r["seq"], r["gap_seconds"]) for r in repeat_gaps(tokens, "at").collect()} == {(2, 200), (3, 3)}


def test_burst_of_a_rare_word_is_flagged(spark, tmp_path):
    # Over six days, 1,100 words are more frequent than the one that bursts for an hour.
    common = " ".join(f"w{i}" for i in range(1100))
    lines = [(i, 3 * 3600 * i, common) for i in range(48)]
    land(spark, tmp_path, *lines, (500, 3600 * 50, " ".join(["burst"] * 30)))
    flagged = models.word_count_anomaly(spark, str(tmp_path), threshold=4.0).collect()
    assert ("burst", 30, "spike") in {(r["word"], r["frequency"], r["direction"]) for r in flagged}
