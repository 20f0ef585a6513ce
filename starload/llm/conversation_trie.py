"""Builds the prefix trie of conversations, from containers of suffixes below trie heads."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.text import map_rows, stored

#: Turns in a container beyond which it bursts.
CONTAINER_TURNS = 10_000
_NODE = ("id binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_NOBODY = hashlib.sha256().hexdigest()
_ROOT = b""


def collect_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its ``role`` and ``text`` in the order of ``turn``, null first.

    Null roles and texts become empty; turns with equal numbers follow their role, then their text.
    Rows without a ``conv_id`` are left out. A conversation travels as one row.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def build_trie(convs: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations ``conv_id``, ``turns``.

    A node of depth d stands for the first d turns, which conversation ``conv_id`` has, the smallest of its members.
    ``parent_conv_id`` names the parent in the same way. ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` the
    childless nodes in the subtree, itself included. ``saved_tokens`` is what storing the subtree's turns once
    saves, in characters. ``ends_sha256`` digests the ids of the conversations that end here, ascending and
    joined by commas. Conversations without turns end at the root; a table without rows has no nodes.

    Equal conversations become one first. All start in one container below the root. A container that holds
    too many turns bursts: its conversations move to new containers, one for each next turn after what they
    all share. Shards of containers are then sorted and swept into nodes, one conversation at a time, and the
    nodes above the containers are summed up from them.
    """
    containers = _burst(_distinct(convs), container_turns)
    swept = stored(convs.sparkSession, _sweep(containers), "trie-nodes")
    nodes = swept.filter("path is null").drop("path", "chars").unionByName(_above(swept.filter("path is not null")))
    nodes = stored(convs.sparkSession, nodes, "trie")
    parents = nodes.filter("n_children > 0").select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _distinct(convs: DataFrame) -> DataFrame:
    """Different conversations: ``path`` (an id for each beginning), ``chars`` by turn, members and their digest."""
    turn = F.transform("turns", lambda t: F.unhex(F.md5(F.concat(F.md5(t["role"].cast("binary")), F.md5(t["text"].cast("binary"))).cast("binary"))))
    chars = F.transform("turns", lambda t: F.char_length(t["text"]).cast("long"))

    def paths():
        def convert(batch):
            out = []
            for turns in batch["turns"].to_pylist():
                path, last = [], _ROOT
                for t in turns:
                    path.append(last := xxhash.xxh3_128_digest(last + t))
                out.append(path)
            return {"conv_id": batch["conv_id"], "key": [p[-1] if p else _ROOT for p in out], "path": out, "chars": batch["chars"]}
        return convert

    rows = stored(convs.sparkSession, map_rows(
        convs.filter("conv_id is not null").select("conv_id", turn.alias("turns"), chars.alias("chars")), paths,
        "conv_id long, key binary, path array<binary>, chars array<long>"), "paths")
    # The ids of a large group of copies travel in packed pieces and are digested one after another.
    pieces = rows.groupBy("key", F.shiftright("conv_id", 16).alias("piece")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")).select(
        "key", "piece", F.size("ids").alias("n"), F.array_min("ids").alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != key:
                    if key is not None:
                        done.append((key, count, first, digest.hexdigest()))
                    key, count, first, digest = row["key"], 0, row["first"], hashlib.sha256()
                digest.update((("," if count else "") + row["ids"]).encode())
                count += row["n"]
            yield _batch(done, ["key", "n", "first", "ends"], [pa.binary(), pa.int64(), pa.int64(), pa.string()])
        if key is not None:
            yield _batch([(key, count, first, digest.hexdigest())], ["key", "n", "first", "ends"],
                         [pa.binary(), pa.int64(), pa.int64(), pa.string()])

    members = pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(
        digests, "key binary, n long, first long, ends string")
    once = rows.groupBy("key").agg(F.first("path").alias("path"), F.first("chars").alias("chars"))
    return stored(convs.sparkSession, once.join(members, "key").drop("key"), "conversations")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _at(depth: Column) -> Column:
    """Id of the beginning of so many turns."""
    return F.when(depth > 0, F.get("path", depth - 1)).otherwise(F.expr("X''"))


def _burst(convs: DataFrame, container_turns: int) -> DataFrame:
    """Adds ``head``, the trie node that a conversation's container hangs on, ``cut``, its depth, and ``inner``.

    ``inner`` tells that the conversation ends at a head that others go beyond.
    """
    active = convs.withColumn("cut", F.lit(0)).withColumn("inner", F.lit(False)).withColumn("head", _at(F.col("cut")))
    settled = None
    while True:
        sizes = active.groupBy("head").agg(F.sum(F.size("path") - F.col("cut") + 1).alias("turns"), F.count("*").alias("n"),
                                           F.min("path").alias("low"), F.max("path").alias("high"))
        # An id names a whole beginning, so the first and the last path share what all share.
        full = stored(convs.sparkSession, sizes.filter((F.col("turns") > container_turns) & (F.col("n") > 1)).select(
            "head", F.size(F.array_intersect("low", "high")).alias("shared")), "full-containers")
        if full.isEmpty():
            return active if settled is None else settled.unionByName(active)
        placed = active.join(full, "head", "left")
        calm = placed.filter("shared is null").drop("shared")
        settled = calm if settled is None else settled.unionByName(calm)
        active = stored(convs.sparkSession, placed.filter("shared is not null").withColumn("inner", F.size("path") <= F.col("shared"))
                        .withColumn("cut", F.least(F.size("path"), F.col("shared") + 1)).withColumn("head", _at(F.col("cut")))
                        .drop("shared"), "burst-containers")


def _sweep(containers: DataFrame) -> DataFrame:
    """The nodes below the heads, and for each container its head with ``path`` and ``chars`` above it."""
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    names = [x.split()[0] for x in _NODE.split(", ")] + ["path", "chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Open nodes from the head down: id, smallest member, members, children, leaves, saved, digest, characters.
        head, cut, above, last, open_nodes, out = None, 0, None, [], [], []

        def close(depth: int) -> None:
            while len(open_nodes) > depth + 1:
                node, first, n, children, leaves, saved, ends, chars = open_nodes.pop()
                leaves, saved, up = leaves or 1, saved + (n - 1) * chars, open_nodes[-1]
                out.append((node, up[0], cut + len(open_nodes), first, n, children, leaves, saved, ends, None, None))
                up[1:6] = min(up[1], first), up[2] + n, up[3] + 1, up[4] + leaves, up[5] + saved

        def finish() -> None:
            close(0)
            node, first, n, children, leaves, saved, ends, _ = open_nodes.pop()
            out.append((node, None, cut, first, n, children, leaves if children or above[2] else 1, saved, ends, *above[:2]))

        for batch in batches:
            for row in batch.to_pylist():
                path = row["path"][row["cut"]:]
                if row["head"] != head:
                    if head is not None:
                        finish()
                    head, cut, last = row["head"], row["cut"], []
                    above = row["path"][:cut], row["chars"][:cut], row["inner"]
                    open_nodes.append([head, row["first"], 0, 0, 0, 0, _NOBODY, 0])
                shared = 0
                while shared < min(len(path), len(last)) and path[shared] == last[shared]:
                    shared += 1
                close(shared)
                for node, chars in zip(path[shared:], row["chars"][cut + shared:], strict=True):
                    open_nodes.append([node, row["first"], 0, 0, 0, 0, _NOBODY, chars])
                end = open_nodes[-1]
                end[1], end[2], end[6], last = min(end[1], row["first"]), end[2] + row["n"], row["ends"], path
                if len(out) > 10_000:
                    yield _batch(out, names, types)
                    out.clear()
        if head is not None:
            finish()
        yield _batch(out, names, types)

    return containers.select("head", "cut", "inner", "path", "chars", "n", "first", "ends").repartition("head").sortWithinPartitions(
        "head", "path").mapInArrow(run, f"{_NODE}, path array<binary>, chars array<long>")


def _above(heads: DataFrame) -> DataFrame:
    """The heads and all nodes above them, summed up from their containers."""
    size = F.size("path")
    steps = heads.select("*", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    own = F.col("at") == size
    nodes = stored(heads.sparkSession, steps.groupBy(_at(F.col("at")).alias("node")).agg(
        F.first(F.when(F.col("at") > 0, _at(F.col("at") - 1))).alias("up"), F.first("at").cast("long").alias("depth"),
        F.min_by("id", "conv_id").alias("owner"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.when(own, F.col("n_children")).otherwise(0)).alias("below"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved"), F.max(F.when(own, F.col("ends_sha256"))).alias("ends"),
        F.first(F.coalesce(F.get("chars", F.col("at") - 1), F.lit(0))).alias("chars")), "trie-heads")
    # Each node's own saving goes to one container below it, which adds it to all nodes on its path.
    savings = nodes.groupBy(F.col("owner").alias("id")).agg(
        F.collect_list(F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))).alias("savings"))

    def rows():
        def convert(batch):
            out = []
            for path, savings in zip(batch["path"].to_pylist(), batch["savings"].to_pylist(), strict=True):
                at = {s["depth"]: s["saved"] for s in savings}
                total = 0
                for depth in range(len(path), -1, -1):
                    total += at.get(depth, 0)
                    out.append((path[depth - 1] if depth else _ROOT, total))
            return dict(enumerate(zip(*out, strict=True)))
        return convert

    saved = map_rows(heads.join(savings, "id").select("path", "savings"), rows, "node binary, own long").groupBy("node").agg(
        F.sum("own").alias("own"))
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("heads"))
    return nodes.join(saved, "node").join(children, "node", "left").select(
        F.col("node").alias("id"), F.col("up").alias("parent"), "depth", "conv_id", "n_convs",
        (F.col("below") + F.coalesce("heads", F.lit(0))).alias("n_children"), "n_leaves",
        (F.col("saved") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(_NOBODY)).alias("ends_sha256"))
