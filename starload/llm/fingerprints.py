"""Document fingerprints: bottom-k sketches of word shingles, by SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
K = 64
_BITS = 48  # of a hash that the sketch keeps
_DIGITS = _BITS // 4


def fingerprint(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The ``k`` smallest hashes of the text's distinct shingles, ascending, as an array of longs.

    A text with fewer words than a shingle is one shingle; a null text or one without
    words has none and gives an empty array.
    """
    hashes = F.transform(F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - words, F.lit(0))
        whole = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(words))))
        return F.when(F.size(h) >= words, runs).otherwise(whole)

    # The nested transform binds the word hashes to a name, so that they are computed once.
    found = F.element_at(F.transform(F.array(F.coalesce(hashes, F.array().cast("array<bigint>"))), shingles), 1)
    kept = F.transform(found, lambda h: F.shiftrightunsigned(h, 64 - _BITS))
    return F.slice(F.array_sort(F.array_distinct(kept)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of both parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity; 1 for two empty sketches."""
    both = merge(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(1 << _BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    union = distinct_shingles(merge(a, b, k), k)
    shared = resemblance(a, b, k) * union
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """The hashes as hexadecimal digits, one after another."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), _DIGITS, "0"))), "")


def with_next(docs: DataFrame, ranges: int = 256) -> DataFrame:
    """Adds ``next``: the row that follows in descending ``doc_id``, as a struct; after the last comes the first.

    The ids are cut into ranges at their quantiles. Each range also gets a guest, the first row of the
    next one below, so every row finds its follower within its range. Rows with equal ids
    follow each other in the order of their texts; a null id counts as the smallest.
    """
    from starload.llm.sharding import find_range

    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.select(F.percentile_approx(order, [i / ranges for i in range(1, ranges)], 10_000).alias("at")).first()["at"]
    placed = docs.withColumn("order", order).withColumn("range", find_range(order, sorted(set(cuts or []))))
    first = {r.range: r.order for r in placed.groupBy("range").agg(F.max("order").alias("order")).collect()}
    filled = sorted(first)
    hosts = [(below, first[below], host) for below, host in zip(filled, filled[1:] + filled[:1], strict=True)]
    guests = docs.sparkSession.createDataFrame(hosts, "range int, order long, host int")  # one row for each range
    columns = F.struct(*docs.columns)
    rows = placed.select("range", "order", columns.alias("row"), F.lit(False).alias("guest"))
    guests = placed.join(F.broadcast(guests), ["range", "order"]).select(
        F.col("host").alias("range"), "order", columns.alias("row"), F.lit(True).alias("guest"))
    in_range = Window.partitionBy("range").orderBy("guest", F.desc("order"), F.col("row")["text"])
    return (rows.unionByName(guests).withColumn("next", F.lead("row").over(in_range))
            .filter(~F.col("guest")).select("row.*", "next"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``sketch`` of every whole text; repeated rows give repeated results."""
    return docs.select("doc_id", "text", fingerprint(F.col("text")).alias("sketch"))
