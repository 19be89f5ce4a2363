"""From raw documents to packed training sequences.

Every stage takes (spark, docs, base_folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of the documents they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitflow.llm import decontaminate, packing, pii, quality, simhash
from profitflow.session import checkpoint_dir, ensure_checkpoint_dir
from profitflow.sources.tables import read_table


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column with a null-safe key of id and text, clear of the columns' own names."""
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("_doc"),
        F.coalesce("doc_id", F.lit(-1)).alias("_id"),
        F.xxhash64("text").alias("_text"),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the hard limits or that the quality rules, taken together, reject."""
    ensure_checkpoint_dir(spark)
    keyed = _with_keys(docs)
    scored = quality.score_quality(docs.withColumn("_text", F.xxhash64("text")), ("doc_id", "_text"))
    rejected = scored.where(~F.col("kept")).select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "_text")
    return keyed.join(rejected, ["_id", "_text"], "left_anti").select("_doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    ensure_checkpoint_dir(spark)
    groups = simhash.near_duplicate_groups(docs.withColumn("_text", F.xxhash64("text")), keys=("_text",))
    kept = groups.groupBy("group").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "_text")).alias("k")).select("k.*")
    return _with_keys(docs).join(kept, ["_id", "_text"]).dropDuplicates(["_id", "_text"]).select("_doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hits = decontaminate.benchmark_hits(docs, read_table(ensure_checkpoint_dir(spark), base, "benchmark"))
    hit = hits.where(F.col("n_hit") > 0).select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_hash").alias("_text"))
    return _with_keys(docs).join(hit, ["_id", "_text"], "left_anti").select("_doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew."""
    clean = docs.withColumn("text", pii.redact_personal_data("text"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written below the checkpoint folder."""
    docs = read_table(ensure_checkpoint_dir(spark), base, "documents")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
