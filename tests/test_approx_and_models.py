import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import read_sql
from wordtide.plans import models, repeat_reports, sketch_reports

TOK = (
    r"CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[] ELSE "
    r"string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END"
)


def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW line_feed AS SELECT * FROM '{os.path.join(tables, 'line_feed.parquet')}'")
    return con


def test_approx_distinct_per_hour_and_feed_within_bounds(spark, sf001):
    con = duck(sf001)
    exact_h = dict(con.execute(
        f"SELECT epoch_us(arrived_at) // 3600000000, count(DISTINCT w) FROM (SELECT arrived_at, unnest({TOK}) w FROM line_feed) GROUP BY 1"
    ).fetchall())
    got_h = {int(r.hour_start.timestamp()) // 3600: r.distinct_words for r in sketch_reports.approx_hourly_distinct_words(spark, sf001).collect()}
    exact_f = dict(con.execute(
        f"SELECT feed_id, count(DISTINCT w) FROM (SELECT feed_id, unnest({TOK}) w FROM line_feed) GROUP BY 1"
    ).fetchall())
    got_f = {r.feed_id: r.distinct_words for r in sketch_reports.approx_distinct_words_per_feed(spark, sf001).collect()}
    for exact, got in ((exact_h, got_h), (exact_f, got_f)):
        assert set(exact) == set(got)
        errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_hitters_among_many_rare_words(spark):
    counts = {"": 5_000, "often": 30_000, "limit": 1_500, "below": 700}
    total = 300_000
    rare = F.concat(F.lit("w"), F.col("id"))  # more different words than the sketch tracks
    rows = spark.range(total - sum(counts.values()), numPartitions=8).select(rare.alias("word"))
    for word, n in counts.items():
        rows = rows.union(spark.range(n).select(F.lit(word)))
    found = {r["word"]: r["estimated_frequency"] for r in sketch_reports.heavy_hitters(rows, 0.005).collect()}
    assert found.keys() == {"", "often", "limit"}
    assert all(0 <= n - counts[word] <= 0.0005 * total for word, n in found.items())
    assert sketch_reports.heavy_hitters(rows.where("word is null"), 0.005).count() == 0


def test_gap_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    sql = read_sql("repeat_gap_summary").split("SELECT word, CAST(count(*)")[0]
    gaps = con.execute(sql + " SELECT word, (ms - prev_ms) // 1000 FROM g WHERE prev_ms IS NOT NULL").fetchall()
    by_word = {}
    for w, g in gaps:
        by_word.setdefault(w, []).append(g)
    got = repeat_reports.approx_repeat_gap_quantiles(spark, sf001).collect()
    assert {r.word for r in got} == {w for w, v in by_word.items() if len(v) >= 100}
    for r in got:
        values = sorted(by_word[r.word])
        n = len(values)
        assert r.repeats == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_forecast_beats_previous_day_on_held_out_day(spark, sf001):
    pred = models.word_rate_forecast(spark, sf001)
    rows = pred.collect()
    assert len(rows) == 24 * len({r.word for r in rows}) and all(r.predicted >= 0 for r in rows)
    con = duck(sf001)
    actual = Counter()
    for hour, w, n in con.execute(
        f"WITH l AS (SELECT DISTINCT seq, arrived_at, text FROM line_feed) "
        f"SELECT epoch_us(arrived_at) // 3600000000, w, count(*) FROM (SELECT arrived_at, unnest({TOK}) w FROM l) GROUP BY 1, 2"
    ).fetchall():
        actual[(hour, w)] = n
    mae = sum(abs(actual[(int(r.hour_start.timestamp()) // 3600, r.word)] - r.predicted) for r in rows) / len(rows)
    naive = sum(abs(actual[(int(r.hour_start.timestamp()) // 3600, r.word)] - actual[(int(r.hour_start.timestamp()) // 3600 - 24, r.word)]) for r in rows) / len(rows)
    assert mae <= naive


def test_word_vectors_place_shared_contexts_together(spark, tmp_path):
    # A made-up corpus: "cat" and "dog" share their neighbours, "car" has others.
    lines = []
    for i in range(400):
        lines += [f"the {a} sat on the mat" for a in ("cat", "dog")] + ["the car drove on the road fast"]
    rows = [(i, 1, None, None, t) for i, t in enumerate(lines)]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, "seq bigint, feed_id bigint, arrived_at timestamp, sent_at timestamp, text string").write.parquet(
        str(folder / "line_feed.parquet")
    )
    vectors = models.word_vectors(spark, str(folder), size=16, min_count=1)
    near = [r.word for r in models.nearest_words(vectors, "cat", 3).collect()]
    assert near[0] == "dog"


@pytest.mark.parametrize("threshold", [4.0])
def test_anomaly_flags_a_made_up_spike(spark, tmp_path, threshold):
    import datetime as dt

    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for hour in range(24 * 7):
        for _ in range(5):
            rows.append((seq, 1, base + dt.timedelta(hours=hour), None, "steady word"))
            seq += 1
    for _ in range(60):
        rows.append((seq, 1, base + dt.timedelta(hours=100), None, "burst"))
        seq += 1
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, "seq bigint, feed_id bigint, arrived_at timestamp, sent_at timestamp, text string").write.parquet(
        str(folder / "line_feed.parquet")
    )
    flagged = models.word_count_anomaly(spark, str(folder), threshold=threshold).collect()
    assert [(r.word, r.direction) for r in flagged] == [("burst", "spike")]
    assert flagged[0].hour_start.timestamp() == (base + dt.timedelta(hours=100)).timestamp()
