"""Learned models over the line feed: hourly rate forecasts, anomaly flags and word vectors.

All three start from hourly per-word counts, an aggregate with a map-side
partial step, and restrict the learning to a bounded set of frequent words
(a top-k by token count), so what is joined or broadcast is bounded by k,
not by the vocabulary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.time import floor_time, utc_date
from wordtide.operators.counts import top_words, word_counts
from wordtide.operators.dedup import distinct_deliveries
from wordtide.operators.tokens import tokenize
from wordtide.sources import tables

HOUR = 3600
DAY = 86400


def _hourly_word_counts(lines: DataFrame) -> DataFrame:
    """Tokens per (word, UTC arrival hour) with the hour's day and hour of day."""
    hourly = lines.select(floor_time("arrived_at", HOUR).alias("hour_start"), "text")
    counts = word_counts(tokenize(hourly, keep=["hour_start"]), keys=["hour_start"])
    return counts.withColumn("hod", _hour_of_day("hour_start"))


def _hour_of_day(ts):
    """UTC hour of day, 0 to 23, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(F.col(ts)) / F.lit(HOUR)), F.lit(24)).cast("int")


def _median_with_zeros(values, days):
    """Median of ``values`` (one per day with tokens) padded with zeros to ``days`` values."""
    padded = F.concat(F.array_repeat(F.lit(0).cast("bigint"), days - F.size(values)), F.sort_array(values))
    n = F.size(padded)
    lower = F.element_at(padded, ((n + 1) / 2).cast("int"))
    upper = F.element_at(padded, ((n + 2) / 2).cast("int"))
    return (lower + upper) / 2.0


def word_rate_forecast(
    spark: SparkSession, tables_dir: str, top: int = 1000, forecast_day: str | None = None
) -> DataFrame:
    """Forecast each hour of the last day for the ``top`` words of the days before it.

    The forecast for a word and hour of day is the median of that hour's
    counts over all training days, days without the word counting 0.  The
    median is robust to bursts and, for sparse words, predicts the common
    zero, which keeps absolute errors low.  Only lines of earlier days are used.
    """
    feed = distinct_deliveries(tables.line_feed(spark, tables_dir).select("seq", "arrived_at", "text"))
    raw = tables.line_feed(spark, tables_dir)
    first, last = raw.agg(F.min(utc_date("arrived_at")), F.max(utc_date("arrived_at"))).first()
    target = last if forecast_day is None else dt.date.fromisoformat(forecast_day)
    days = (target - first).days
    training = _hourly_word_counts(feed.where(utc_date("arrived_at") < F.lit(target)))
    leaders = top_words(training.groupBy("word").agg(F.sum("frequency").alias("frequency")), top).select("word")
    per_hod = (
        training.join(F.broadcast(leaders), "word")
        .groupBy("word", "hod")
        .agg(F.collect_list("frequency").alias("values"))
        .select("word", "hod", _median_with_zeros(F.col("values"), F.lit(days)).alias("predicted"))
    )
    midnight = F.timestamp_seconds(F.lit((target - dt.date(1970, 1, 1)).days * DAY))
    hours = leaders.select("word", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    return hours.join(per_hod, ["word", "hod"], "left").select(
        "word",
        (midnight + F.make_interval(hours=F.col("hod"))).alias("hour_start"),
        F.coalesce("predicted", F.lit(0.0)).cast("double").alias("predicted"),
    )


def word_count_anomaly(
    spark: SparkSession,
    tables_dir: str,
    threshold: float = 4.0,
    min_count: int = 10,
) -> DataFrame:
    """Flag (hour, word) counts that depart strongly from the word's baseline.

    Every word that reaches ``min_count`` in some hour is judged.  Its
    baseline is its linear daily trend (least squares over days) spread over
    the hours by its hour-of-day profile.  A count is flagged when its Poisson
    z-score ``(count - expected) / sqrt(expected + 1)`` reaches ``threshold``
    in either direction and the larger of count and expectation is at least
    ``min_count``.  Hours without the word count as 0, so drops are found as
    well as spikes.
    """
    raw = tables.line_feed(spark, tables_dir).select("seq", "arrived_at", "text")
    hourly = _hourly_word_counts(distinct_deliveries(raw))
    judged = hourly.groupBy("word").agg(F.max("frequency").alias("most")).where(F.col("most") >= min_count).select("word")
    hour = F.floor(F.unix_seconds("arrived_at") / F.lit(HOUR)) * HOUR
    first, last = raw.agg(F.min(hour), F.max(hour)).first()
    if first is None:
        first = last = 0
    hours = F.sequence(F.lit(first), F.lit(last), F.lit(HOUR))
    grid = judged.select("word", F.explode(hours).alias("_s")).select("word", F.timestamp_seconds("_s").alias("hour_start"))
    cells = grid.join(hourly.select("word", "hour_start", "frequency"), ["word", "hour_start"], "left")
    cells = cells.select(
        "word",
        "hour_start",
        F.coalesce("frequency", F.lit(0)).cast("double").alias("n"),
        _hour_of_day("hour_start").alias("hod"),
        F.floor(F.unix_seconds("hour_start") / F.lit(DAY)).cast("double").alias("x"),
    )
    # Daily trend: least squares of the word's daily totals on the day number.
    daily = cells.groupBy("word", "x").agg(F.sum("n").alias("y"))
    fit = daily.groupBy("word").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.select("word", slope.alias("b"), ((F.col("sy") - slope * F.col("sx")) / F.col("k")).alias("a"))
    # Hour-of-day profile: the word's share of its tokens in each hour of the day (smoothed).
    profile = cells.groupBy("word", "hod").agg(F.sum("n").alias("hn"))
    totals = profile.groupBy("word").agg(F.sum("hn").alias("tn"))
    profile = profile.join(totals, "word").select("word", "hod", ((F.col("hn") + 1.0) / (F.col("tn") + 24.0)).alias("share"))
    scored = cells.join(fit, "word").join(profile, ["word", "hod"])
    expected = F.greatest(F.col("a") + F.col("b") * F.col("x"), F.lit(0.0)) * F.col("share")
    scored = scored.withColumn("expected", expected)
    scored = scored.withColumn("score", (F.col("n") - F.col("expected")) / F.sqrt(F.col("expected") + 1.0))
    flagged = scored.where(
        (F.abs("score") >= threshold) & (F.greatest(F.col("n"), F.col("expected")) >= min_count)
    )
    return flagged.select(
        "hour_start",
        "word",
        F.col("n").cast("bigint").alias("frequency"),
        "expected",
        "score",
        F.when(F.col("score") > 0, "spike").otherwise("drop").alias("direction"),
    )


def word_vectors(
    spark: SparkSession,
    tables_dir: str,
    min_count: int = 5,
    min_share: float = 1e-5,
    tokens_per_task: int = 200_000,
    size: int = 32,
    window: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Learn a dense vector per frequent word from the words around it in feed lines.

    Lines (one per delivery number) become word sequences.  A word is frequent
    if it occurs ``min_count`` times and makes up ``min_share`` of all tokens;
    there can be no more than ``1 / min_share`` such words, which bounds the
    model that Spark's Word2Vec holds and broadcasts.  Training runs in one
    task for every ``tokens_per_task`` tokens.  Returns word, frequency and
    the vector as an array of doubles, ready for cosine-similarity search.
    """
    lines = distinct_deliveries(tables.line_feed(spark, tables_dir).select("seq", "text"))
    tokens = tokenize(lines, keep=["seq"], pos="pos")
    total = tokens.count()
    leaders = word_counts(tokens).select("word", "frequency").where(F.col("frequency") >= max(min_count, min_share * total))
    kept = tokens.join(F.broadcast(leaders.select("word")), "word")
    sentences = kept.groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("s"))
    sentences = sentences.select(F.col("s.word").alias("words")).where(F.size("words") > 1)
    model = Word2Vec(
        vectorSize=size, minCount=min_count, windowSize=window, seed=seed, inputCol="words", outputCol="v",
        numPartitions=1 + total // tokens_per_task,
    ).fit(sentences)
    vectors = model.getVectors().select("word", vector_to_array("vector").alias("vector"))
    return vectors.join(leaders, "word").select("word", "frequency", "vector")


def _norm(c):
    return F.sqrt(F.aggregate(F.transform(c, lambda x: x * x), F.lit(0.0), lambda acc, x: acc + x))


def nearest_words(vectors: DataFrame, word: str, k: int = 10) -> DataFrame:
    """The ``k`` words whose vectors have the highest cosine similarity with ``word``'s.

    The probe vector (one row of ``size`` numbers) is taken to the driver and
    used as a literal, so the scan of all vectors needs no join.
    """
    row = vectors.where(F.col("word") == word).select("vector").first()
    if row is None:
        return vectors.select("word", F.lit(0.0).alias("similarity")).limit(0)
    q = F.array(*[F.lit(float(x)) for x in row[0]])
    dot = F.aggregate(F.zip_with("vector", q, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    scored = vectors.where(F.col("word") != word).select("word", (dot / (_norm(F.col("vector")) * _norm(q))).alias("similarity"))
    return scored.orderBy(F.col("similarity").desc(), "word").limit(k)
