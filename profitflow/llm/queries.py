"""The operators applied to whole tables: functions of (spark, base_folder).

Each reads the tables ``documents``, ``pages`` or ``benchmark`` of the folder
and returns one row for every input row (packing: for every piece) with plain
columns and digests, so that two runs can be compared without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profitflow.llm import decontaminate, html_text, language, language_model, packing, pii, quality, secrets, simhash, token_alignment, toxicity, url_rules
from profitflow.session import ensure_checkpoint_dir
from profitflow.sources.tables import read_table

#: verdict, host, path: the house rules for crawled URLs.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(ensure_checkpoint_dir(spark), base, name)


def _id_remainder(divisor: int) -> Column:
    """The CRC-32 of the document id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, base, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, base, "pages").select("page_id", "url", html_text.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are copied examples."""
    found, spans = secrets.find_secrets(_table(spark, base, "documents")), F.col("findings")
    base_spans = F.filter(spans, lambda s: s["rank"] < secrets.BASE_KINDS)
    return found.select(
        "doc_id",
        *[_count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_listed(base_spans), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("bigint").alias("n_live"),
        F.size(F.filter(spans, lambda s: ~s["live"])).cast("bigint").alias("n_copied"),
    )


def document_benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    hits = decontaminate.benchmark_hits(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts, hard limits and the learned quality verdict of every document."""
    return quality.score_quality(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; prototypes are learned from two thirds of the labelled ones."""
    docs = _table(spark, base, "documents")
    held_out = _id_remainder(3) == 1
    prototypes = language.learn_prototypes(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify_language("text", prototypes).alias("_found")).select(
        "doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of every document, learned from nine tenths of them."""
    return language_model.score_texts(_table(spark, base, "documents"), _id_remainder(10) == 0)


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash and the group of near-duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    spans = F.col("_spans")
    base_spans = F.filter(spans, lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    found = _table(spark, base, "documents").select("doc_id", pii.personal_data_spans("text").alias("_spans"))
    return found.select(
        "doc_id",
        *[_count_kind(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(_listed(base_spans), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the house rules allow or block every page's URL, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, base, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_token_links(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, with the corpus-wide counts of its links."""
    return token_alignment.align_tokens(_table(spark, base, "documents"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of them."""
    scored = toxicity.score_toxicity(_table(spark, base, "documents"), _table(spark, base, "labels"), _id_remainder(5) == 0)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
