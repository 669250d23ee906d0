"""The corpus pipeline on a small table."""

import random

import corpus_pipeline
from tests.llm.helpers import documents
from tests.llm.test_counts_and_spans import ENGLISH

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(rng):
    return " ".join(rng.sample(ENGLISH.split() * 8, 160))


def test_copies_are_dropped_when_rows_are_read_in_another_order(spark, tmp_path):
    """The stage is given a plan that numbers its rows differently each time it runs."""
    rng = random.Random(1)
    texts = [prose(rng) for _ in range(40)]
    docs = documents(spark, *texts, *texts[:15], None, "").repartition(4)
    docs.write.parquet(str(tmp_path / "docs"))
    moving = spark.read.parquet(str(tmp_path / "docs")).selectExpr("*", "rand() as place").orderBy("place").drop("place")
    kept = corpus_pipeline.drop_near_copies(spark, moving, "").collect()
    assert sorted(r["text"] or "" for r in kept) == sorted(texts + ["", ""])
    assert list(kept[0].asDict()) == COLUMNS


def test_all_stages(spark, tmp_path):
    rng = random.Random(2)
    texts = [prose(rng) for _ in range(60)]
    texts += texts[:20] + [None, "", "$$$ ### " * 90, "mail me at someone@example.org " + prose(rng)]  # made up for the test
    documents(spark, *texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = documents(spark, *texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == COLUMNS, name
        docs = corpus_pipeline.stored(docs, "test")
    kept = {r["text"] for r in docs.collect()}
    assert 50 <= len(kept) <= 61 and any("[EMAIL]" in t for t in kept) and not any("someone@" in t for t in kept)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} <= set(range(len(texts)))
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_empty_table(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
