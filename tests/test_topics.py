"""Topics of feeds that each speak of one made-up subject, and of one feed that changes its subject."""

import datetime as dt
import random

from wordtide.plans import topics


def test_topics_follow_the_subject_of_each_feed(spark):
    rng = random.Random(2)
    sea, wood = "wave salt ship sail reef tide".split(), "oak leaf moss bark root fern".split()
    rows = [(0, 1, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), None)]
    for day in (1, 2):
        for hour in range(24):
            for feed in (1, 2, 3):
                subject = sea if feed == 1 or (feed == 3 and day == 1) else wood
                rows.append((len(rows), feed, dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc), " ".join(rng.choices(subject, k=12)).capitalize() + ". 12"))
    episodes = topics.feed_episodes(spark.createDataFrame(rows, "seq long, feed_id long, arrived_at timestamp, text string")).cache()
    assert episodes.count() == 2 * 24 * 3
    word_lists, shares = topics.learn_topics(episodes, topics=2, most=0.9, list_size=6)
    lists = {r["topic"]: {w["word"] for w in r["words"]} for r in word_lists.collect()}
    assert sorted(map(sorted, lists.values())) == sorted(map(sorted, (sea, wood)))
    at_sea = next(t for t, words in lists.items() if words == set(sea))
    found = {(r["feed_id"], r["day"].day): (r["share"], r["change"]) for r in shares.where(shares.topic == at_sea).collect()}
    assert all(found[key][0] > 0.9 for key in ((1, 1), (1, 2), (3, 1))) and all(found[key][0] < 0.1 for key in ((2, 1), (2, 2), (3, 2)))
    assert found[3, 1][1] is None and found[3, 2][1] < -0.8 and abs(found[1, 2][1]) < 0.1


def test_words_of_a_line_are_found_once(spark):
    rows = [(1, 1, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), text) for text in ("12 .", None, "")]
    episodes = topics.feed_episodes(spark.createDataFrame(rows, "seq long, feed_id long, arrived_at timestamp, text string"))
    assert episodes._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert episodes.count() == 0
