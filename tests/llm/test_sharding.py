"""Shards: near equal sizes, gapless slots, and equal texts together."""

from collections import defaultdict

from starload.llm.sharding import shard_documents


def _shards(spark, texts: list[str | None]) -> list:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = shard_documents(docs, shards=4, ranges_per_shard=16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return rows


def _bytes(rows: list) -> list[int]:
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.size
    return [sizes[shard] for shard in range(4)]


def test_equal_texts_share_a_shard_and_sizes_are_near_equal(spark):
    texts = [f"text {i} " + "é" * (i % 50) for i in range(800)] + ["copied " * 9] * 150 + ["seldom copied"] * 30 + [None, "", None]
    rows = _shards(spark, texts)
    places = defaultdict(set)
    for r in rows:
        places[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(x) == 1 for x in places.values())
    sizes = _bytes(rows)
    assert max(sizes) < 1.05 * min(sizes)


def test_copies_larger_than_a_shard_are_spread(spark):
    sizes = _bytes(_shards(spark, [f"text {i}" for i in range(300)] + ["copied " * 3] * 700))
    assert max(sizes) < 1.2 * min(sizes)


def test_small_tables(spark):
    assert _shards(spark, []) == []
    assert len(_shards(spark, ["one"])) == 1
