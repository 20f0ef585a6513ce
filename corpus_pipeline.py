"""Prepares a document corpus for training: from raw documents to token ids.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again before the next stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import bpe, decontaminate, language, line_dedup, near_duplicates
from starload.llm.queries import ranks
from starload.llm.text import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language is recognised; learns from those with a ``lang``.

    Null, empty and letterless texts go too. Without any ``lang`` there is nothing to learn, and all documents stay.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs
    found = language.identify_languages(docs, model, reject=True)
    rejected = found.filter(F.col("lang_pred") == language.UNDETERMINED)
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated lines; documents of which nothing is left go."""
    rows = line_dedup.delete_repeated_lines(docs).filter((F.col("n_deleted") == 0) | F.col("text").rlike(r"\S"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, ranks()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("lines", delete_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
