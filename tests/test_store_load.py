import datetime as dt

from wordtide.plans.store_load import feed_to_store_load
from wordtide.sinks.batches import read_batches
from wordtide.sources.tables import LINE_FEED_SCHEMA

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def land(spark, folder, *lines):
    rows = [(seq, 1, NOON, None, text) for seq, text in lines]
    spark.createDataFrame(rows, LINE_FEED_SCHEMA).write.mode("append").parquet(f"{folder}/line_feed.parquet")


def test_each_line_is_stored_once(spark, tmp_path):
    spark.createDataFrame([(5, "old"), (9, "")], "id bigint, text string").write.parquet(f"{tmp_path}/line_store.parquet")
    out = str(tmp_path / "out")
    land(spark, tmp_path, (1, "old"), (1, "old"), (2, ""), (3, None), (3, None), (4, "é" * 1030))
    first = {tuple(r) for r in feed_to_store_load(spark, str(tmp_path), out).collect()}
    assert {(seq, text) for seq, _, text in first} == {(1, "old"), (2, ""), (4, "é" * 1024)}
    assert len({i for _, i, _ in first}) == 3 and min(i for _, i, _ in first) > 9

    assert {tuple(r) for r in feed_to_store_load(spark, str(tmp_path), out).collect()} == first
    land(spark, tmp_path, (6, "new"), (7, None))
    again = {tuple(r) for r in feed_to_store_load(spark, str(tmp_path), out).collect()}
    assert first < again and {text for _, _, text in again - first} == {"new"}
    stored = read_batches(spark, f"{out}/lines", "").where("seq IS NULL").select("id", "text")
    assert {tuple(r) for r in stored.collect()} == {(5, "old"), (9, "")}
    assert sorted(r["seq"] for r in read_batches(spark, f"{out}/without-text", "").collect()) == [3, 7]
