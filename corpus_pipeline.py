"""Turns raw documents into token ids for language-model training.

Each stage takes what the one before it kept, as (spark, docs, folder of
tables), and decides for good: poor documents, further copies and documents
with benchmark passages are dropped, secrets are blotted out, and the rest is
encoded.  ``run`` stores the result of every stage before the next one reads
it.

The first stage gives every row a number of its own, by which it is judged from
then on.  So rows without a doc_id, or with one that others have too, stay or go
by their own texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import byte_bpe, contamination, near_duplicates, secret_scan, text_quality
from fleetscope.session import stored


#: Column with the number of a row.
ROW = "row_number"


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the rows' numbers in place of their doc_id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _only(docs: DataFrame, judged: DataFrame, keep: str) -> DataFrame:
    """The rows of ``docs`` for whose number ``judged`` has ``keep``."""
    kept = judged.where(keep).select(F.col("doc_id").alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject, numbered."""
    # Numbers depend on how the rows are read, so they are given out once.
    docs = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    by_row = docs.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    return _only(docs, text_quality.quality_scores(_by_row(docs), by_row), "kept")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the smallest doc_id."""
    groups = near_duplicates.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(first.alias("doc_id"))
    return _only(docs, kept.withColumn("kept", F.lit(True)), "kept")


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages aren't a notable part."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    judged = contamination.contamination(_by_row(docs), benchmark)
    return _only(docs, judged.withColumn("clean", ~F.col("contaminated")), "clean")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source, lang, n_tokens and token_ids of every document."""
    encoded = byte_bpe.encode(docs, byte_bpe.vocabulary_file())
    return encoded.select(
        "doc_id", "source", "lang", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", uncontaminated),
    ("secret removal", without_secrets),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
