"""The corpus jobs over a small folder, column by column against plain Python."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starload.llm import queries

from .conftest import SCHEMA, passage
from .test_bpe import RANKS
from .test_classifiers import SPEECH

WORD = re.compile("[^\x20\x09-\x0d]+")


def _sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _crc32_of_id(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def _texts() -> dict[int, str | None]:
    """Speech in three languages with odd texts, copies, shared passages and credentials, all made up for these tests."""
    rng = random.Random(11)
    texts = {i: " ".join(rng.choices(SPEECH[list(SPEECH)[i % 3]], k=30)) for i in range(150)}
    shared = passage(900, 70)
    texts |= {200: None, 201: "", 202: " \n\t", 203: "12 34 !", 204: "one word two\x1cwords \x0b three"}
    texts |= {210 + i: f"{passage(i, 20 + i)} {shared} {passage(50 + i, 9)}" for i in range(5)}
    texts |= {220: texts[210], 221: texts[210].upper(), 222: texts[211] + " more words", 223: shared.rsplit(" ", 30)[0]}
    texts |= {230: 'ü password = "hunter2hunter2" and token:abc AKIA' + "Q7" * 9, 231: "𝒳 " + "0123456789abcdef" * 2 + " SECRET=a1b2c3"}
    return texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, list(SPEECH)[i % 3] if i < 150 else None, "web", len(t or "")) for i, t in _texts().items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture
def vocabularies(tmp_path, monkeypatch, definition):
    lines = [base64.b64encode(token) + b" %d\n" % rank for token, rank in RANKS.items()]
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"".join(lines))
    (tmp_path / "word_bpe_49k.json").write_text(definition, encoding="utf-8")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def _by_id(rows) -> dict[int, tuple]:
    found = {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert found.keys() == _texts().keys()
    return found


def test_secret_spans(spark, folder):
    assign = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,})"""
    patterns = {"assign": assign, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
    for i, (*counts, digest, spans) in _by_id(queries.secret_spans(spark, folder)).items():
        found = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns.values()) for m in re.finditer(p, _texts()[i] or ""))
        listed = [f"{list(patterns)[k]}:{start}:{end}" for start, k, end in found]
        assert counts == [sum(k == kind for _, kind, _ in found) for k in range(3)]
        assert digest == _sha256(",".join(listed))
        assert [s for s in spans.split(",") if s and not s.startswith("format")] == listed


def test_languages_do_not_depend_on_labels_held_out(spark, folder, tmp_path):
    found = _by_id(queries.document_languages(spark, folder))
    for i, (held_out, lang, score) in found.items():
        assert held_out == (_crc32_of_id(i) % 4 == 2) and 0 <= score <= 1
        assert lang == list(SPEECH)[i % 3] if i < 150 else lang in {*SPEECH, "und"}
    assert {found[i][1] for i in (200, 201, 202, 203)} == {"und"}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.col("doc_id").isin([i for i, row in found.items() if row[0]])
    docs.withColumn("lang", F.when(held_out, "zz").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    assert {i: row[:2] for i, row in _by_id(queries.document_languages(spark, str(tmp_path))).items()} == {i: row[:2] for i, row in found.items()}


def test_toxicity_scores_do_not_depend_on_labels_held_out(spark, tmp_path):
    # "blorgface" is an insult made up for this test.
    texts = {i: f"{passage(i, 12)} {'you blorgface' if i % 2 else 'you there'} {passage(i + 1, 5)}" for i in range(400)} | {400: None, 401: ""}
    scores = []
    for flipped in (False, True):
        path = f"{tmp_path}/{flipped}"
        spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA).coalesce(1).write.parquet(f"{path}/documents.parquet")
        labels = [(i, i % 2 ^ (flipped and _crc32_of_id(i) % 5 == 0)) for i in range(400)]
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(f"{path}/labels.parquet")
        scores.append({r.doc_id: tuple(r)[1:] for r in queries.toxicity_scores(spark, path).collect()})
    assert scores[0].keys() == texts.keys()
    for i, (held_out, score, predicted) in scores[0].items():
        assert held_out == (_crc32_of_id(i) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)
        assert scores[1][i] == pytest.approx(scores[0][i])
    unseen = [predicted == i % 2 for i, (held_out, _, predicted) in scores[0].items() if held_out and i < 400]
    assert sum(unseen) >= 0.98 * len(unseen) and scores[0][400][1:] == scores[0][401][1:] and not scores[0][400][2]


def test_shards_have_equal_sizes_and_keep_equal_texts_together(spark, folder):
    shards, of_text = defaultdict(list), defaultdict(set)
    for i, (size, crc, law, shard, slot, grown) in _by_id(queries.document_shards(spark, folder)).items():
        data = (_texts()[i] or "").encode()
        assert (size, crc, law, grown) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shards[shard].append((slot, size))
        of_text[data].add(shard)
    assert shards.keys() == set(range(16)) and all(len(s) == 1 for s in of_text.values())
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    sizes = [sum(size for _, size in rows) for rows in shards.values()]
    largest = max(len(t or "") for t in _texts().values())
    assert max(sizes) - min(sizes) <= 2 * largest


def test_passages_of_earlier_documents_are_removed(spark, folder):
    first, expected = {}, {}
    for i, text in sorted(_texts().items()):
        words = WORD.findall(text or "")
        windows = [tuple(words[j:j + 50]) for j in range(len(words) - 49)]
        gone = {j + k for j, window in enumerate(windows) if first.get(window, i) < i for k in range(50)}
        for window in windows:
            first.setdefault(window, i)
        expected[i] = len(words), len(gone), _sha256(" ".join(w for j, w in enumerate(words) if j not in gone))
    assert sum(n > 0 for _, n, _ in expected.values()) >= 5
    assert _by_id(queries.documents_without_repeated_passages(spark, folder)) == expected


def test_near_duplicates_of_documents(spark, folder):
    sets, group = {}, {}
    for i, text in _texts().items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i], group[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set(), i
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert group[220] == group[221] == 210
    assert _by_id(queries.near_duplicates_of_documents(spark, folder)) == {i: (len(sets[i]), group[i]) for i in sets}
