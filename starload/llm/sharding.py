"""Splits a corpus into shards of near equal size by sampled splitters."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starload.llm.text import stored

_ID_BITS = 21  # of the key; the text's checksum takes the upper 32


def find_range(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending splitters are at most ``key``: a binary search as an SQL expression."""
    steps = max(1, len(splitters).bit_length())
    table = F.lit([*splitters, *[(1 << 63) - 1] * ((1 << steps) - len(splitters))])
    jumps = F.array(*(F.lit(1 << step) for step in reversed(range(steps))))
    return F.aggregate(jumps, F.lit(0), lambda at, jump: F.when(F.element_at(table, at + jump) <= key, at + jump).otherwise(at))


def draw_splitters(rows: DataFrame, weight: float, ranges: int, per_range: int = 32, salt: int = 0) -> list[int]:
    """Boundaries of about equal size from a sample in which a row's chance grows with its size."""
    chance = F.col("size") * (ranges * per_range / max(weight, 1.0))
    draw = F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(1 << 30)) / (1 << 30)
    keys = sorted(r.key for r in rows.filter(draw < chance).select("key").collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def shard_documents(docs: DataFrame, shards: int = 16, ranges_per_shard: int = 64, rows_per_range: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, a gapless number within the shard from 0.

    Rows are ordered by a key made of the text's checksum and a hash of the id. Splitters drawn from a size-weighted
    sample cut that order into many ranges; ranges that turn out to hold over twice their share are cut again. Whole
    ranges then go to the shards, the largest first, each to the shard with the fewest bytes. Equal texts go to one
    shard, however many ranges they fill, unless they are larger than a shard. Sizes are UTF-8 bytes plus one; a null text has size 1 and
    its checksum is 0. Repeated rows are kept. The number of ranges, not the number of rows, bounds what is collected.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    crc = F.crc32(data)
    rows = stored(docs.sparkSession, docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), crc.alias("text_crc32"),
        (F.shiftleft(crc, _ID_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << _ID_BITS))).alias("key")), "shard-rows")
    total = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    weight, ranges = total["size"] or 0, max(shards * ranges_per_shard, math.ceil(total["n"] / rows_per_range))
    splitters = sorted({_text_start(key) for key in draw_splitters(rows, weight, ranges)})
    for attempt in range(1, 8):
        placed = rows.withColumn("range", find_range(F.col("key"), splitters))
        loads = placed.groupBy("range").agg(
            F.sum("size").alias("size"), F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        overfull = [r for r in loads if r["size"] > 2 * weight / ranges and r["low"] < r["high"]]
        if not overfull or attempt == 7:
            break
        heavy = placed.filter(F.col("range").isin([r.range for r in overfull]))
        size = sum(r["size"] for r in overfull)
        one_text = {_text_start(r["low"]) for r in overfull if _is_one_text(r)}
        more = set()
        for key in draw_splitters(heavy, size, math.ceil(2 * size * ranges / weight), salt=attempt):
            start = _text_start(key)
            more |= {key} if start in one_text else {start, start + (1 << _ID_BITS)}
        if more <= set(splitters):
            break
        splitters = sorted({*splitters, *more})
    where = docs.sparkSession.createDataFrame(_place(loads, shards), "range int, shard int, first long")
    number = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    return placed.withColumn("number", number).join(F.broadcast(where), "range").select(  # one row for each range
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("slot"))


def _text_start(key: int) -> int:
    """The smallest key of the same text."""
    return key >> _ID_BITS << _ID_BITS


def _is_one_text(load: Row) -> bool:
    return _text_start(load["low"]) == _text_start(load["high"])


def _place(loads: list[Row], shards: int) -> list[tuple[int, int, int]]:
    """Range, shard and first slot for every range."""
    groups = defaultdict(list)
    for r in loads:
        groups[_text_start(r["low"]) if _is_one_text(r) else -1 - r["range"]].append(r)
    share = sum(r["size"] for r in loads) / shards
    units = []
    for group in groups.values():
        units += [group] if sum(r["size"] for r in group) <= share else [[r] for r in group]
    places, slots, filled = [], [0] * shards, [(0, shard) for shard in range(shards)]
    for unit in sorted(units, key=lambda unit: (-sum(r["size"] for r in unit), unit[0]["range"])):
        size, shard = heapq.heappop(filled)
        for r in unit:
            places.append((r["range"], shard, slots[shard]))
            size, slots[shard] = size + r["size"], slots[shard] + r["n"]
        heapq.heappush(filled, (size, shard))
    return places
