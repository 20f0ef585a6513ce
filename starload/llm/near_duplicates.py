"""Groups documents whose word shingles are similar, by a prefix-filtered similarity join."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.text import among, distinct, hashes_of_words, map_rows, stored, window_hashes

WORDS = 5
#: Two texts link when their shingles' Jaccard similarity is at least this many percent.
PERCENT = 75
_MATCHES = [1, 2, 4, 8, 16, 32]  # shared shingles that a text may ask for before it is compared
_POSTING = 0.5  # cost of one more shingle in a prefix, in candidates
_BUCKET = 100_000  # shingles that are sorted at once to find the shared ones
_BITS = 40  # of a shingle's hash that travel to its bucket, whose number gives the others
ROUNDS = 2


def shingle_set(data: bytes) -> np.ndarray:
    """Distinct five-word shingles as ascending hashes; a shorter text is one shingle."""
    return distinct(window_hashes(hashes_of_words(data, any_case=True), WORDS))


def common_shingles(texts: DataFrame, share: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that at least about a ``share`` of the texts have, ascending, and how many texts have them.

    A batch reports only what is common within it, and what is common overall is common in
    some batch. There are at most 1/share times as many as an average text has.
    """
    def rows():
        def convert(batch):
            found = [shingle_set(data) for data in batch["data"].to_pylist()]
            shingles, counts = np.unique(np.concatenate(found), return_counts=True)
            often = counts >= max(3, 2 * share * len(found))
            return {"shingle": shingles[often].view(np.int64), "n": counts[often], "of": np.full(often.sum(), len(found))}
        return convert

    total = texts.count()
    counted = map_rows(texts.select("data"), rows, "shingle long, n long, of long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counted.filter(F.col("n") >= max(24, share * total)).collect()
    shingles = np.array([r.shingle for r in found], np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.array([r.n for r in found], np.int64)[order]


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Words are what ASCII white space separates, with A-Z in lower case. Two documents link
    when the Jaccard similarity of their distinct five-word shingles is at least 0.75. A text with
    fewer words is one shingle; one without words, or null, has none and links with
    nothing. Rows without an id get the component null. Rows that repeat an id belong
    together. Other columns of ``docs`` are not read.

    Texts with equal words are one node from the start. Shingles are ordered by the number of texts that have them. The
    first ones of a text form its prefix, and similar texts share some of theirs. Each text lengthens its prefix as long as
    that saves candidates, for every further shingle asks for one more match. A text of which over a quarter stands
    nowhere else is similar to none. Texts with enough matches are compared, exactly.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    common = spark.sparkContext.broadcast(common_shingles(texts))  # bounded, see common_shingles

    def describe():
        def convert(batch):
            data = batch["data"].to_pylist()
            return {"doc_id": batch["doc_id"], "n": [len(shingle_set(d)) for d in data],
                    "key": [xxhash.xxh3_128_digest(b" ".join(d.lower().split())) for d in data]}
        return convert

    sizes = stored(spark, map_rows(texts, describe, "doc_id long, n long, key binary"), "shingle-counts")
    groups = sizes.filter("n > 0").groupBy("key").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"))
    nodes = groups.filter("node is not null").groupBy("node").agg(F.min("n").alias("n"))
    one_each = stored(spark, texts.withColumnRenamed("doc_id", "node").join(nodes.select("node"), "node"), "texts")
    buckets = math.ceil((nodes.agg(F.sum("n")).first()[0] or 1) / _BUCKET)
    shared = stored(spark, _shared_shingles(one_each, common, buckets), "shared-shingles")
    links = _links(one_each, stored(spark, _prefixes(shared, nodes), "postings"))
    same_words = sizes.filter("n > 0").join(groups.drop("n"), "key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    components = connected_components(links.unionByName(same_words))
    return sizes.join(components, sizes["doc_id"] == components["node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _shared_shingles(texts: DataFrame, common: Broadcast, buckets: int) -> DataFrame:
    """``node``, ``shingle``, ``texts`` for every shingle that several texts have.

    Most shingles stand in one text alone. They travel packed, many to a row, to the bucket of their hash, which
    returns those that it finds twice. Common shingles are known to be shared and need no bucket of their own.
    """
    def pack():
        shingles_in_order, _ = common.value

        def convert(batch):
            found = [shingle_set(data) for data in batch["data"].to_pylist()]
            nodes = np.repeat(batch["node"].to_numpy(), [len(x) for x in found])
            shingles = np.concatenate(found)
            often = among(shingles, shingles_in_order)
            bucket = ((shingles >> np.uint64(_BITS)) % np.uint64(buckets)).astype(np.int64)
            bucket[often] = -1 - nodes[often] % buckets
            order = np.lexsort((nodes, bucket))
            own, starts = np.unique(bucket[order], return_index=True)
            ends, nodes, shingles = np.append(starts[1:], len(order)), nodes[order], shingles[order]
            short = shingles.view(np.uint8).reshape(-1, 8)[:, :_BITS // 8]
            return {"bucket": own, "nodes": [_packed(nodes[a:b]) for a, b in zip(starts, ends, strict=True)],
                    "shingles": [(shingles if k < 0 else short)[a:b].tobytes() for k, a, b in zip(own, starts, ends, strict=True)]}
        return convert

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        nodes = np.concatenate([_unpacked(x) for x in table["nodes"].to_pylist()])
        data = b"".join(table["shingles"].to_pylist())
        if bucket < 0:
            at = np.searchsorted(common.value[0], np.frombuffer(data, np.uint64))
            return pa.table({"node": nodes, "shingle": -1 - at, "texts": common.value[1][at]})
        short = np.zeros((len(nodes), 8), np.uint8)
        short[:, :_BITS // 8] = np.frombuffer(data, np.uint8).reshape(len(nodes), -1)
        shingles = short.view(np.int64).ravel()
        _, at, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        keep = counts[at] > 1
        return pa.table({"node": nodes[keep], "shingle": shingles[keep] | bucket << _BITS, "texts": counts[at][keep]})

    packed = map_rows(texts.select("node", "data"), pack, "bucket long, nodes binary, shingles binary")
    return packed.groupBy("bucket").applyInArrow(meet, "node long, shingle long, texts long")


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending whole numbers as their differences, in as few bytes as all fit."""
    steps = np.diff(ascending)
    kind = next(k for k in "BHIQ" if not len(steps) or int(steps.max()) <= np.iinfo(k).max)
    return kind.encode() + ascending[:1].tobytes() + steps.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    first = np.frombuffer(data, np.int64, 1, 1)
    return np.cumsum(np.concatenate([first, np.frombuffer(data, chr(data[0]), offset=9).astype(np.int64)]))


def _overlap(n: Column, others: Column | None = None) -> Column:
    """Shingles that a text must share with a similar one of ``others`` shingles; without these, with any similar one."""
    if others is None:
        return F.ceil(n * PERCENT / 100)
    return F.ceil((n + others) * PERCENT / (100 + PERCENT))


def _prefixes(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node``, ``n``, ``matches``, ``known``, ``indexed``, ``shingle``: the shingles of each text's prefix that others have too.

    ``matches`` tells how many matches the text asks for, ``known`` how many of its shingles others have.
    ``indexed`` marks the shingles that count towards texts with at least as many; more must be shared with them.

    A similar text has at least three quarters of this one's shingles. So it has ``matches`` of any that are a quarter
    of them and ``matches`` more. Those that stand in no other text come first and need not be listed. Every text met at a
    shingle costs a row, and a comparison for each ``matches`` of them.
    """
    def place(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared")).join(nodes, "node")
        least = _overlap(F.col("n"))
        return found.withColumn("least", least).withColumn("room", F.size("shared") - least).filter("room >= 0")

    # Texts that are similar to none leave shingles behind that no other text has.
    rest = shared.join(place(shared).select("node"), "node")
    counts = rest.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    found = place(rest.drop("texts").join(counts, "shingle"))
    options = []
    for matches in _MATCHES:
        size = (F.col("room") + matches).cast("int")
        candidates = F.aggregate(F.slice("shared", F.lit(1), size), F.lit(0.0), lambda total, s: total + s["texts"])
        options.append(F.when(F.col("least") >= matches, F.struct((candidates * (1 + 1 / matches) + size * _POSTING).alias("cost"), F.lit(matches).alias("matches"))))
    found = found.withColumn("matches", F.array_min(F.array(*options))["matches"])
    prefix = F.slice("shared", F.lit(1), (F.col("room") + F.col("matches")).cast("int"))["shingle"]
    to_larger = F.size("shared") - _overlap(F.col("n"), F.col("n"))
    return found.select("node", "n", "matches", F.size("shared").alias("known"), to_larger.alias("room"), F.posexplode(prefix).alias("at", "shingle")).select(
        "node", "n", "matches", "known", ((F.col("room") >= 0) & (F.col("at") < F.col("room") + F.col("matches"))).alias("indexed"), "shingle")


def _links(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect whatever similar texts connect.

    The texts that share a shingle first choose a leader, and each text is compared with the leader that it shares
    most shingles with. A few rounds with other leaders connect large groups of copies at the cost of one
    comparison for each text. Whatever then still shares shingles without being connected is compared in full.
    """
    spark = texts.sparkSession
    placed = postings.withColumn("component", F.col("node"))

    def sets():
        def convert(batch):
            return {"node": batch["node"], "shingles": [shingle_set(d).tobytes() for d in batch["data"].to_pylist()]}
        return convert

    texts = texts.join(postings.select("node").distinct(), "node").select("node", "data")
    texts = stored(spark, map_rows(texts, sets, "node long, shingles binary"), "shingle-sets")

    links = spark.createDataFrame([], "a long, b long")
    for attempt in range(ROUNDS + 1):
        apart = placed.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("shingle")
        placed = stored(spark, placed.join(apart, "shingle"), "apart")
        if placed.isEmpty():
            break
        pairs = _with_leaders(placed, attempt) if attempt < ROUNDS else _all_pairs(placed)
        links = links.unionByName(stored(spark, _similar(pairs, texts), "links"))
        if attempt < ROUNDS:
            placed = placed.drop("component").join(connected_components(links), "node", "left").withColumn(
                "component", F.coalesce("component", "node"))
    return links


def _with_leaders(placed: DataFrame, attempt: int) -> DataFrame:
    """Each text with the leader, not connected to it yet, that it shares most shingles with.

    Texts with little of their own come first, as edited copies are more like the original than like each other. The
    order of leaders is the same for all shingles, so that similar texts have mostly the same.
    """
    leaders = placed.groupBy("shingle").agg(
        F.min_by(F.struct("node", "n", "component", "known"), F.struct(F.floor((1 - F.col("known") / F.col("n")) * 32), F.xxhash64("node", F.lit(attempt)))).alias("leader"))
    met = placed.join(leaders, "shingle").filter(
        (F.col("component") != F.col("leader.component")) & (F.least("known", "leader.known") >= _overlap(F.col("n"), F.col("leader.n"))))
    shared = met.groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).count()
    return shared.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _all_pairs(placed: DataFrame) -> DataFrame:
    """All pairs of texts, not connected yet, that share enough shingles.

    Two texts of different components share only shingles that are still here, so these can be counted. The
    largest component of each shingle is on one side only. Of the text with fewer shingles, only indexed ones count.
    """
    sizes = placed.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    placed = placed.join(main, "shingle").withColumn("text", F.struct("n", "node", "matches"))
    x, y = placed.filter("component != main").alias("x"), placed.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component"))
    counts = F.when(F.col("x.text") > F.col("y.text"), F.col("y.indexed")).otherwise(F.col("x.indexed"))
    can_link = F.least("x.known", "y.known") >= _overlap(F.col("x.n"), F.col("y.n"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & once & counts & can_link)
    pairs = met.groupBy(F.least("x.text", "y.text").alias("a"), F.greatest("x.text", "y.text").alias("b")).agg(F.count("*").alias("shared"))
    # What two texts share beyond the prefix that ends first is at most the rest of that text.
    beyond = F.greatest(_overlap(F.col("a.n"), F.col("a.n")) - F.col("a.matches"), _overlap(F.col("b.n")) - F.col("b.matches"))
    return pairs.filter(F.col("shared") >= _overlap(F.col("a.n"), F.col("b.n")) - beyond).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    def rows():
        def convert(batch):
            keep = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            keep = np.flatnonzero(keep)
            return {"a": batch["a"].take(keep), "b": batch["b"].take(keep)}
        return convert

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")
    return map_rows(both, rows, "a long, b long")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Documents without words and rows without an id stay; of rows that repeat an id, all stay or none.
    """
    groups = near_duplicate_groups(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)
