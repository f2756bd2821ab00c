"""Corpus jobs over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe, decontaminate, exact_substrings, fuzzy_passages, language_id, nearest, secret_scan, simhash, toxicity, url_filter, vector_groups
from reelhouse.llm.shared import fold, open_table

#: Hosts and paths with a fixed verdict, as (verdict, host, path).
URL_LIST = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Rank file of the multilingual vocabulary, in the folder TOKENIZER_DIR.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Words of a shingle and greatest bit distance of near-duplicate documents.
SHINGLE_WORDS, MAX_BITS = 4, 4


def vocabulary(folder: str | None = None) -> list[bytes]:
    """Entries of the multilingual vocabulary, from ``folder`` or else TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.filter_urls(open_table(spark, folder, "pages"), URL_LIST)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credential-shaped strings of every document, with how many of them look live."""
    docs = open_table(spark, folder, "documents")
    found = secret_scan.scan_secrets(docs, "text", F.col("source"), secret_owner(F.col("source")), ["doc_id"])
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.span_list(F.col("findings"), 3), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
    )


def secret_owner(source):
    """Owner of a repository named ``owner/repository``; a name without a slash is its own owner."""
    return F.substring_index(source, "/", 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth."""
    docs = open_table(spark, folder, "documents")
    labels = open_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    docs = open_table(spark, folder, "documents")
    return docs.select("doc_id", byte_bpe.bpe_round_trip(F.col("text"), vocabulary()).alias("tokens")).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by prototypes that never saw the held-out quarter."""
    docs = open_table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), language_id.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest.nearest_neighbours(open_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places where a document repeats a benchmark item, small edits included."""
    return decontaminate.find_leaks(open_table(spark, folder, "documents"), open_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = simhash.near_duplicates(open_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without 100-byte strings that occur earlier."""
    found = exact_substrings.remove_earlier_substrings(open_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, small edits included."""
    return fuzzy_passages.shared_passages(open_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding, among those of its label."""
    return vector_groups.vector_groups(open_table(spark, folder, "embeddings"))
