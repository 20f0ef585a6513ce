"""Every operator on nulls, empty, very long and repeated texts, clashing column names and an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starload.llm import (
    bpe, decontaminate, fingerprints, language, line_dedup, near_duplicates, secrets, sharding, substring_dedup, toxicity)

from .test_bpe import RANKS


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), F.substring("text", 1, 200).alias("text"))


#: Operators that return one row for each row of the documents.
ONE_ROW_EACH = {
    "tokens": lambda docs: bpe.encode_documents(docs, RANKS, decode=True),
    "secrets": secrets.find_secrets,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.withColumn("toxic", F.col("doc_id") % 2))),
    "language": lambda docs: language.identify_languages(docs, language.learn_languages(docs)),
    "lines": line_dedup.delete_repeated_lines,
    "shards": sharding.shard_documents,
    "passages": substring_dedup.remove_repeated_passages,
    "near_duplicates": near_duplicates.near_duplicate_groups,
    "fingerprints": lambda docs: fingerprints.with_next(fingerprints.fingerprint_documents(docs)),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each_odd_row(odd_rows, name):
    rows = ONE_ROW_EACH[name](odd_rows).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_rows.select("doc_id").collect())


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_empty_table(odd_rows, name):
    assert ONE_ROW_EACH[name](odd_rows.limit(0)).collect() == []


def test_benchmark_search_with_odd_rows_on_both_sides(odd_rows):
    found = {r.doc_id for r in decontaminate.find_leaks(odd_rows, _benchmark(odd_rows)).collect()}
    assert found == {5, 6, 7, None}
    kept = decontaminate.decontaminate(odd_rows, _benchmark(odd_rows))
    assert kept.columns == odd_rows.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 8, None}
    assert decontaminate.find_leaks(odd_rows, _benchmark(odd_rows).limit(0)).collect() == []
    assert decontaminate.find_leaks(odd_rows.limit(0), _benchmark(odd_rows)).collect() == []
