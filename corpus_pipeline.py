"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import jaccard_join, packing, personal_data, quality_rules, source_mix
from wordtide.llm.stored import stored
from wordtide.sources.tables import documents


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like ordinary prose."""
    rows = docs.select(F.struct("*").alias("document"), "text", "lang")
    references = quality_rules.learn_references(docs)
    return quality_rules.judge(rows, keep=["document"], references=references).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near copies.

    Rows are told apart by a number, so repeated or null ids do no harm.  It is written
    first, as Spark may number the rows differently when it reads them again.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "text", F.struct("*").alias("document")), "numbered")
    copies = jaccard_join.link_documents(rows, id_column="row").where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    rows = personal_data.find(docs.select(F.struct("*").alias("document"), "text"))
    changed = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return rows.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    mixed = source_mix.mix_sources(rows, source_mix.plan(docs)).where("repeats > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per piece of a training sequence."""
    return packing.pack(docs, packing.byte_bpe_encoder())


STAGES = [
    ("quality rules", drop_poor_text),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
