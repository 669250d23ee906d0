import datetime as dt
import os
import tempfile
import time

import pytest

from wordtide.operators.counts import word_counts
from wordtide.operators.tokens import tokenize
from wordtide.plans import live_text, stream_jobs
from wordtide.sinks.batches import read_batches, read_text_batches, write_batch
from wordtide.sources.tables import LINE_FEED_SCHEMA
from wordtide.streaming import windows
from wordtide.streaming.event_time import DROPPED_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def feed_rows(rows):
    """Rows of (seq, feed_id, ms of arrival, ms of event or None, text)."""
    return [
        (s, f, BASE + dt.timedelta(milliseconds=a), None if e is None else BASE + dt.timedelta(milliseconds=e), t)
        for s, f, a, e, t in rows
    ]


def land(spark, folder, rows):
    """Append rows to ``folder`` as a new Parquet file."""
    spark.createDataFrame(feed_rows(rows), LINE_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_windowed_counts_resume_after_stop(spark):
    """A stop and a resume from the same checkpoint count every window once."""
    root = tempfile.mkdtemp(prefix="wt-")
    feed, work = os.path.join(root, "feed"), os.path.join(root, "work")
    os.makedirs(work)
    first = [(1, 1, 0, 0, "a b a"), (2, 1, 1000, 1000, "simple"), (3, 2, 2999, 2999, "simple a")]
    second = [(4, 1, 3000, 3000, "a  Simple"), (3, 2, 2999, 2999, "simple a")]
    land(spark, feed, first)
    stream_jobs.windowed_feed_counts(spark, feed, "t", work_dir=work, flush=False)
    land(spark, feed, second)
    got = stream_jobs.windowed_feed_counts(spark, feed, "t", work_dir=work).collect()
    counts = {(int((r.window_start.timestamp() - BASE.timestamp())), r.word): r.frequency for r in got}
    assert counts == {(0, "a"): 4, (0, "b"): 1, (0, "simple"): 2, (3, "a"): 1, (3, ""): 1, (3, "Simple"): 1}


def test_deduplicated_window_count_counts_copies_once(spark):
    root = tempfile.mkdtemp(prefix="wt-")
    feed = os.path.join(root, "feed")
    land(spark, feed, [(1, 1, 0, 0, "a a"), (1, 1, 0, 0, "a a"), (2, 1, 10, 10, "a")])
    out = stream_jobs.windowed_feed_counts(spark, feed, "d", deduplicate=True).collect()
    assert [(r.word, r.frequency) for r in out] == [("a", 3)]


def stepwise(spark, job, rows, cuts, tmp_path):
    """The result of ``job`` when ``rows`` land in parts cut at ``cuts``, with a stop after each part."""
    work = str(tmp_path / "work")
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        land(spark, str(tmp_path / "line_feed.parquet"), rows[start:end])
        out = job(spark, str(tmp_path), work_dir=work, flush=end == len(rows))
    return sorted((tuple(r) for r in out.collect()), key=str)


MINUTE = 60_000
# (seq, feed, arrival ms, event ms, text); line 2 is delivered again in a later part.
REPEATS = [
    (1, 1, 0, None, "a b a"),
    (2, 2, 5_000, None, "a"),
    (3, 1, 9_999, None, "b"),
    (2, 2, 5_000, None, "a"),
    (4, 1, 14 * MINUTE, None, "a"),
    (5, 1, 40 * MINUTE, None, "c a"),
]


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 3, 4, 5]])
def test_repeat_gaps_do_not_depend_on_batches(spark, tmp_path, cuts):
    got = stepwise(spark, stream_jobs.feed_repeat_intervals, REPEATS, cuts, tmp_path)
    assert [(seq, pos, word, gap) for seq, pos, word, gap, _ in got] == [
        (1, 2, "a", 0), (2, 0, "a", 0), (2, 0, "a", 5), (3, 0, "b", 9), (4, 0, "a", 835), (5, 1, "a", 1560),
    ]
    assert {line for *_, line in got} == {"(a,0)", "(a,5)", "(b,9)", "(a,835)", "(a,1560)"}
    assert read_text_batches(spark, str(tmp_path / "work" / "text")).count() == 6


# Line 2 comes again 8 hours late and line 1 after that.
LATE_COPIES = [
    (1, 1, 0, None, "a b a"),
    (2, 2, 1_000, None, "a simple"),
    (9, 2, 1_000, None, "simple"),
    (3, 1, 480 * MINUTE, None, "c"),
    (2, 2, 1_000, None, "a simple"),
    (4, 1, 481 * MINUTE, None, "c"),
    (1, 1, 0, None, "a b a"),
]


@pytest.mark.parametrize("cuts", [[], [4], [1, 2, 3, 4, 5, 6]])
def test_late_copies_count_in_their_window(spark, tmp_path, cuts):
    got = stepwise(spark, stream_jobs.feed_windowed_word_count, LATE_COPIES, cuts, tmp_path)
    counts = {(round((start - BASE.replace(tzinfo=start.tzinfo)).total_seconds()), word, n) for start, _, word, n, _ in got}
    assert counts == {(0, "a", 6), (0, "b", 2), (0, "simple", 2), (28_800, "c", 1), (28_860, "c", 1)} and len(got) == 5
    lines = [r["line"] for r in read_text_batches(spark, str(tmp_path / "work" / "text")).collect()]
    assert {line for *_, line in got} <= set(lines)  # earlier counts of a window may be there too
    assert len(lines) == len(set(lines)) + lines.count("word count print>(c,1)") - 1


def test_late_copies_count_by_feed(spark, tmp_path):
    got = stepwise(spark, stream_jobs.per_feed_windowed_word_count, LATE_COPIES, [4, 6], tmp_path)
    assert [(feed, word, n) for feed, *_, word, n in got] == [(1, "a", 4), (1, "b", 2), (1, "c", 1), (1, "c", 1), (2, "a", 2), (2, "simple", 2)]


@pytest.mark.parametrize("cuts", [[], [4], [1, 2, 3, 4, 5, 6, 7]])
def test_late_lines_count_once(spark, tmp_path, cuts):
    """A line that comes hours late counts; its copies and those of earlier lines don't."""
    rows = [*LATE_COPIES, (5, 1, 2_000, None, "b late"), (5, 1, 2_000, None, "b late")]
    got = stepwise(spark, stream_jobs.deduplicated_windowed_word_count, rows, cuts, tmp_path)
    counts = [(round((start - BASE.replace(tzinfo=start.tzinfo)).total_seconds()), word, n) for start, _, word, n in got]
    assert sorted(counts) == [(0, "a", 3), (0, "b", 2), (0, "late", 1), (0, "simple", 1), (28_800, "c", 1), (28_860, "c", 1)]


def test_words_are_counted_where_their_windows_were_gathered(spark, monkeypatch):
    lines = spark.createDataFrame(feed_rows([(i, i % 2, i, None, "a b a") for i in range(9)]), LINE_FEED_SCHEMA)

    def counted():
        gathered = windows.gather_windows(lines, "3 seconds", ["feed_id"])
        counts = word_counts(tokenize(gathered, keep=["feed_id", "window_start"]), ["feed_id", "window_start"])
        plan = counts._jdf.queryExecution().executedPlan().toString()
        return "Exchange" in plan.split("Generate")[0], sorted((r["feed_id"], r["word"], r["frequency"]) for r in counts.collect())

    expected = [(0, "a", 10), (0, "b", 5), (1, "a", 8), (1, "b", 4)]
    assert counted() == (False, expected)
    monkeypatch.setattr(windows, "BUSY_WINDOW", 4)
    assert counted() == (True, expected)


def test_much_text_is_dealt_to_more_tasks(spark, monkeypatch):
    """Each task has few enough words to count them in memory."""
    lines = spark.createDataFrame(feed_rows([(i, i % 2, i * 3000, None, "a b a") for i in range(90)] + [(90, 1, 0, None, None)]), LINE_FEED_SCHEMA)
    few = windows.gather_windows(lines, "3 seconds", ["feed_id"])
    monkeypatch.setattr(windows, "TASK_TEXT", 10)
    many = windows.gather_windows(lines, "3 seconds", ["feed_id"])
    assert few.rdd.getNumPartitions() <= 8 and many.rdd.getNumPartitions() == 46
    assert sorted(few.collect(), key=str) == sorted(many.collect(), key=str)


def test_hourly_words_from_a_small_sketch(spark, tmp_path):
    """With far more words than the sketch tracks, estimates stay within the stated error."""
    rare = [" ".join(f"r{i}-{j}" for j in range(400)) for i in range(40)]
    lines = [(i, 1, i * 1000, None, text + " top" * 40 + " next" * 20) for i, text in enumerate(rare)]
    land(spark, str(tmp_path / "line_feed.parquet"), lines + lines[:5])
    total = 40 * 460
    got = {r["word"]: r["estimated_frequency"] for r in stream_jobs.approx_hourly_top_words(spark, str(tmp_path), k=2, error=0.01).collect()}
    assert abs(got["top"] - 1600) <= 0.01 * total and abs(got["next"] - 800) <= 0.01 * total


def test_repeat_gaps_within_a_feed(spark, tmp_path):
    got = stepwise(spark, stream_jobs.per_feed_repeat_intervals, REPEATS, [3], tmp_path)
    assert got == [(1, 1, 2, "a", 0), (1, 3, 0, "b", 9), (1, 4, 0, "a", 840), (1, 5, 1, "a", 1560), (2, 2, 0, "a", 0)]


# Line 3 is 40 minutes late; line 5 has no event time; the window of line 4 is open for 3 s more.
EVENTS = [
    (1, 1, 0, 0, "a a"),
    (2, 1, 50 * MINUTE, 50 * MINUTE, "a"),
    (3, 1, 51 * MINUTE, 11 * MINUTE, "late"),
    (4, 1, 51 * MINUTE + 1, 50 * MINUTE - 1, "b"),
    (5, 1, 52 * MINUTE, None, "untimed"),
    (6, 1, 90 * MINUTE, 90 * MINUTE, "c"),
]


@pytest.mark.parametrize("cuts", [[], [2], [1, 2, 3, 4, 5]])
def test_lateness_does_not_depend_on_batches(spark, tmp_path, cuts):
    got = stepwise(spark, stream_jobs.watermarked_window_count, EVENTS, cuts, tmp_path)
    starts = {(round((start - BASE.replace(tzinfo=start.tzinfo)).total_seconds()), word, n) for start, _, word, n in got}
    assert starts == {(0, "a", 2), (3000, "a", 1), (2997, "b", 1), (5400, "c", 1)}
    dropped = read_batches(spark, str(tmp_path / "work" / "dropped"), DROPPED_SCHEMA)
    assert {(r["seq"], r["window_start"] is None) for r in dropped.collect()} == {(3, False), (5, True)}


def test_late_rows_are_reported(spark, tmp_path):
    land(spark, str(tmp_path / "line_feed.parquet"), EVENTS)
    assert {r["seq"] for r in stream_jobs.late_row_side_output(spark, str(tmp_path)).collect()} == {3, 5}


def test_unfinished_attempt_is_not_read(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1)], "word string, frequency int")
    rows.write.parquet(f"{root}/batch_id=0/attempt=lost")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)
    assert read_batches(spark, root, "").count() == 1


def wait_for_lines(spark, output, wanted, seconds=90):
    """The lines under ``output`` once there are ``wanted`` of them."""
    deadline = time.time() + seconds
    while time.time() < deadline:
        lines = [r["line"] for r in read_text_batches(spark, output).collect()]
        if len(lines) >= wanted:
            return sorted(lines)
        time.sleep(1)
    raise AssertionError(f"{len(lines)} of {wanted} lines after {seconds} s")


def live_folders(tmp_path):
    (tmp_path / "in").mkdir()
    return [str(tmp_path / name) for name in ("in", "out", "work")]


def test_live_word_count_closes_windows_and_goes_on(spark, tmp_path):
    folders = live_folders(tmp_path)
    for name, text, total in [("1", "a b\ra\nsimple\n", 2), ("2", "c\n", 3)]:
        (tmp_path / "in" / name).write_text(text, newline="")
        query = live_text.start_word_count(spark, *folders)
        try:
            lines = wait_for_lines(spark, folders[1], total)
        finally:
            query.stop()
    assert lines == ["word count print>(a,2)", "word count print>(b,1)", "word count print>(c,1)"]


def test_live_repeats_are_remembered_after_a_stop(spark, tmp_path):
    folders = live_folders(tmp_path)
    for name, text, total in [("1", "a b a\n \n", 1), ("2", "b\n", 2)]:
        (tmp_path / "in" / name).write_text(text)
        query = live_text.start_repeat_intervals(spark, *folders)
        try:
            lines = wait_for_lines(spark, folders[1], total)
            query.processAllAvailable()
        finally:
            query.stop()
    assert lines[0] == "(a,0)" and lines[1].startswith("(b,") and len(lines) == 2
