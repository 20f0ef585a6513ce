"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import base64
import os
import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import language, near_duplicates, text

from .conftest import SCHEMA, passage
from .test_bpe import RANKS
from .test_classifiers import SPEECH


def test_stages_drop_copies_leaks_and_texts_without_language(spark, corpus, tmp_path, monkeypatch):
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(
        b"".join(base64.b64encode(token) + b" %d\n" % rank for token, rank in RANKS.items()))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    leaked = passage(500, 40)
    texts = {i: passage(i, 60) for i in range(40)}
    texts |= {40: texts[3] + " more", 41: f"{passage(41, 60)} {leaked}", 42: "12 34", 43: None, 44: ""}
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(40))
    assert all(r.n_tokens * 4 == len(r.ids) for r in rows)


def test_texts_in_languages_that_were_not_learned_go(spark):
    rng = random.Random(6)

    def text(*langs: str) -> str:
        return " ".join(rng.choices([word for lang in langs for word in SPEECH[lang]], k=40))

    rows = [(i, text(lang), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(200, text("en"), None), (201, text("en", "de"), None), (202, text("fr"), None),
             (203, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(40)), None)]  # made-up gibberish
    docs = spark.createDataFrame([(i, t, lang, None, len(t)) for i, t, lang in rows], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(202))


def test_all_documents_stay_where_no_language_is_known(spark, odd_rows):
    docs = odd_rows.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == docs.count()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_odd_and_of_no_rows(spark, odd_rows, tmp_path, name, stage):
    spark.createDataFrame([(1, passage(500, 40)), (None, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage(spark, odd_rows, str(tmp_path)).columns == odd_rows.columns
    kept = stage(spark, odd_rows, str(tmp_path)).select("doc_id").distinct().collect()
    assert 5 in {r.doc_id for r in kept}
    assert stage(spark, odd_rows.limit(0), str(tmp_path)).collect() == []


def test_functions_for_executors_need_no_copy_of_the_package():
    """Runs pickled functions in a process that cannot import the package."""
    data = cloudpickle.dumps((near_duplicates.shingle_set, language.Familiarity, text.word_memo))
    code = ("import pickle, sys; shingles, familiarity, memo = pickle.load(sys.stdin.buffer); "
            "assert len(shingles(b'a b c d e f')) == 2; assert familiarity(['some words here'] * 4, __import__('numpy').zeros(4, int)).holds('words'); "
            "assert memo()[b'x']; assert not any(m.split('.')[0] == 'starload' for m in sys.modules)")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], input=data, check=True, cwd="/", env=env)
