"""Cleans a document corpus for training a language model and encodes it.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run``
applies them in order to the ``documents`` of a folder of tables and writes
every stage's rows to the session's shared folder before the next one reads
them.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import byte_bpe, decontaminate, secret_scan, simhash, toxicity
from reelhouse.llm.jobs import MAX_BITS, SHINGLE_WORDS, secret_owner, vocabulary
from reelhouse.llm.shared import fold, open_table
from reelhouse.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    labels = open_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, rows without an id last."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, SHINGLE_WORDS, MAX_BITS, key="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = rows.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return decontaminate.without_leaks(docs, open_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking credentials masked and ``n_chars`` in step."""
    masked = secret_scan.mask_live_secrets(docs, "text", F.col("source"), secret_owner(F.col("source")))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (four little-endian bytes each) and whether they decode to its exact text."""
    encoded = docs.select("doc_id", "text", byte_bpe.bpe_round_trip(F.col("text"), vocabulary()).alias("tokens"))
    exact = F.col("tokens.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), "tokens.ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_contaminated),
    ("secrets", mask_secrets),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the cleaned corpus."""
    docs = open_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
