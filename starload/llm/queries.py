"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    bpe, decontaminate, language, line_dedup, near_duplicates, secrets, sharding, substring_dedup,
    toxicity)
from starload.llm.text import scratch


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """The document's fold, from its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    rows = bpe.encode_documents(_read(spark, folder, "documents"), ranks(), decode=True)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, counted by kind and listed as kind:start:end."""
    rows = secrets.find_secrets(_read(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != secrets.LEARNED)
    return rows.select("doc_id", *(count(kind) for kind in secrets.KINDS),
                       F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of fold 0 of 5."""
    docs, held_out = _read(spark, folder, "documents"), _fold(5) == 0
    labels = _read(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that has not seen fold 2 of 4."""
    docs, held_out = _read(spark, folder, "documents"), _fold(4) == 2
    model = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the passage and its similarity."""
    return decontaminate.find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated line runs."""
    return line_dedup.delete_repeated_lines(_read(spark, folder, "documents")).select("doc_id", "text", "n_deleted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; the shards have near equal sizes in bytes."""
    return sharding.shard_documents(_read(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages of earlier ones are removed, as a digest."""
    rows = substring_dedup.remove_repeated_passages(_read(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"))
