"""Each operator applied to a whole stored table: functions of (spark, tables_dir)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import jaccard_join, language_model, main_text, packing, quality_model, repeated_passages, simhash, vector_search
from wordtide.llm import personal_data as pii
from wordtide.llm import quality_rules as rules
from wordtide.llm import source_mix as mixing
from wordtide.sources.tables import documents, read_table

QUALITY_THRESHOLD = 0.3


def held_out(folds: int) -> Column:
    """Whether crc32 of the document's id, written as text, is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of up to 2048 ids, one row per piece."""
    return packing.pack(documents(spark, tables_dir), packing.byte_bpe_encoder())


def subword_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a word and a subword model; a tenth is held out of training."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = language_model.score(documents(spark, tables_dir), ~held_out(10), model)
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed("trained", "held_out")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality probability of every document, learned from four fifths of the labels."""
    docs = documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5)).select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score(docs, quality_model.train(docs, labels))
    return scores.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of five-word shingles and the group of near copies it belongs to."""
    return jaccard_join.link_documents(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    docs = documents(spark, tables_dir)
    mixed = mixing.mix_sources(docs, mixing.plan(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    rows = read_table(spark, tables_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("terms"))
    return vector_search.search(vectors, F.col("vec_id") % 50 == 0)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it reads like ordinary prose."""
    docs = documents(spark, tables_dir)
    return rules.judge(docs, references=rules.learn_references(docs))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data; the counts and the digest are of the strict patterns."""
    rows = pii.find(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [F.size(F.filter("strict", of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS[:4])]
    return rows.select("doc_id", *counts, F.sha2(pii.listed(F.col("strict")), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))


def of_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract(read_table(spark, tables_dir, "pages"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document has in common with another."""
    return repeated_passages.find(documents(spark, tables_dir))


def near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of like fingerprints it belongs to."""
    return simhash.link_documents(documents(spark, tables_dir))
