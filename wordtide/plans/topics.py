"""What the feeds talk about: topics learned from the words they send close together in time."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.text import SEPARATOR_CLASS
from wordtide.functions.time import floor_time, utc_date
from wordtide.operators.dedup import distinct_deliveries
from wordtide.session import run_dir
from wordtide.sources.tables import line_feed

# A topic word is letters only; case and punctuation at its end don't make another word.
TRAILING_MARKS = "[.,;:!?]+\\z"
TOPIC_WORD = "\\A[\\p{L}\\p{M}]{2,}\\z"


def feed_episodes(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """feed_id, start, day and words of each feed's lines in every ``minutes`` with a topic word; copies count once.

    Time bounds an episode, so a busy feed has longer ones, but none grows with the history.
    """
    lines = distinct_deliveries(feed.select("seq", "feed_id", "arrived_at", "text"))
    words = F.transform(F.split("text", SEPARATOR_CLASS), lambda w: F.lower(F.regexp_replace(w, TRAILING_MARKS, "")))
    words = F.filter(words, lambda w: w.rlike(TOPIC_WORD))
    kept = lines.select("feed_id", floor_time("arrived_at", 60 * minutes).alias("start"), words.alias("words"))
    # A filter on the words of a line would find them a second time.
    episodes = kept.groupBy("feed_id", "start").agg(F.flatten(F.collect_list("words")).alias("words")).where(F.size("words") > 0)
    return episodes.withColumn("day", utc_date("start"))


def learn_topics(episodes: DataFrame, topics: int = 10, vocabulary: int = 20_000, most: float = 0.5, passes: int = 20, list_size: int = 10) -> tuple[DataFrame, DataFrame]:
    """Topics as weighted word lists, and the share of each in every feed's day.

    The first frame has topic and words (its ``list_size`` heaviest words with
    their weights), the second feed_id, day, topic, share and change: the
    difference from the feed's previous day with lines, null on its first.
    An episode counts by its number of words; the shares of a day add up to 1.

    Topics are learned from the ``vocabulary`` most frequent words that at
    least two and at most a share ``most`` of the ``episodes`` hold; the rest
    say little about a topic.  An episode without such words has no topic and
    is left out.
    """
    vectorizer = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary, minDF=2, maxDF=most).fit(episodes)
    counted = vectorizer.transform(episodes).select("feed_id", "day", "counts", F.size("words").alias("weight"))
    model = LDA(k=topics, maxIter=passes, seed=7, featuresCol="counts", optimizer="online", subsamplingRate=0.2).fit(counted)

    names = episodes.sparkSession.createDataFrame(list(enumerate(vectorizer.vocabulary)), "term int, word string")
    listed = model.describeTopics(list_size).select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t"))
    listed = listed.select("topic", F.col("t.termIndices").alias("term"), F.col("t.termWeights").alias("weight")).join(names, "term")
    heaviest = F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False)
    word_lists = listed.groupBy("topic").agg(heaviest.alias("words"))

    parts = model.transform(counted).select("feed_id", "day", "weight", vector_to_array("topicDistribution").alias("parts"))
    mixed = parts.where(F.array_max("parts") > 0).select("feed_id", "day", "weight", F.posexplode("parts").alias("topic", "part"))
    shares = mixed.groupBy("feed_id", "day", "topic").agg((F.sum(F.col("part") * F.col("weight")) / F.sum("weight")).alias("share"))
    before = F.lag("share").over(Window.partitionBy("feed_id", "topic").orderBy("day"))
    return word_lists, shares.withColumn("change", F.col("share") - before)


def feed_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's share of every topic by day, how it changed, and the topic's word list."""
    path = f"{run_dir(spark, 'feed_topics')}/episodes"
    feed_episodes(line_feed(spark, tables_dir)).write.parquet(path)
    word_lists, shares = learn_topics(spark.read.parquet(path))
    return shares.join(word_lists, "topic").select("feed_id", "day", "topic", "share", "change", "words")
