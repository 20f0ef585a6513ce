"""Shards and fingerprints."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from starload.llm import fingerprints, sharding

from .conftest import passage


def test_shards_have_near_equal_sizes_and_gapless_slots(corpus):
    copies = passage(7, 40)
    texts = [copies if i % 3 == 0 else passage(i, i % 60) for i in range(3000)] + [None, ""]
    rows = sharding.shard_documents(corpus(texts), shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = {}
    for shard in range(4):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        sizes[shard] = sum(r.size for r in mine)
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 4
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_fingerprints_estimate_likeness_and_merge(spark):
    half, other = passage(1, 1500), passage(2, 1500)
    df = spark.createDataFrame([(half, half + " " + other, other)], "a string, whole string, b string").select(
        *(fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "whole", "b")))
    row = df.select(
        fingerprints.resemblance(F.col("a"), F.col("a")).alias("same"), fingerprints.resemblance(F.col("a"), F.col("b")).alias("apart"),
        fingerprints.resemblance(F.col("a"), F.col("whole")).alias("half"),
        fingerprints.containment(F.col("a"), F.col("whole")).alias("inside"),
        fingerprints.distinct_shingles(F.col("whole")).alias("n"),
        fingerprints.resemblance(fingerprints.merge(F.col("a"), F.col("b")), F.col("whole")).alias("merged")).first()
    assert row.same == 1 and row.apart == 0
    assert abs(row.half - 0.5) < 0.25 and row.inside > 0.7 and 2000 < row.n < 4500
    assert row.merged > 0.9


def test_next_document_in_descending_order(corpus):
    docs = corpus({i * 3: passage(i, 8) for i in range(500)})
    following = {r.doc_id: r.next.doc_id for r in fingerprints.with_next(fingerprints.fingerprint_documents(docs)).collect()}
    assert following == {i * 3: (i - 1) % 500 * 3 for i in range(500)}
