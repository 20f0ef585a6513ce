"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text import Memo, map_rows

#: Split pattern of the GPT-2 family of vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space. The pattern always splits between a visible character and white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How far the pattern looks past the end of a match, with room to spare.
_LOOKAHEAD = 8


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes text to little-endian unsigned 32-bit ids and decodes these to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._memo = Memo(lambda unit: np.array(encoding.encode_ordinary(unit), "<u4").tobytes())
        self._units = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        self._sizes, self._starts = sizes, np.cumsum(sizes) - sizes
        self._bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._memo.__getitem__, self._units(text)))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' raw bytes, one after another."""
        parts, tokens = [], np.frombuffer(ids, "<u4")
        for part in (tokens[i:i + 500_000] for i in range(0, len(tokens), 500_000)):
            sizes = self._sizes[part]
            ends = np.cumsum(sizes)
            at = np.repeat(self._starts[part] - ends + sizes, sizes)
            at += np.arange(len(at))
            parts.append(self._bytes[at].tobytes())
        return b"".join(parts)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False,
                     chunk_chars: int = 1 << 16, overlap: int = 1 << 12) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens``, ``ids`` (little-endian uint32) and ``decoded``.

    A text longer than ``chunk_chars`` is cut into chunks that overlap. Each chunk is
    pre-tokenised on its own; two neighbours are stitched at the first pre-token boundary
    that both have in their overlap, since from there on they must agree. The pieces
    between such points are encoded in parallel and their ids are put together again.
    Where an overlap holds no common boundary (one run of letters longer than it), the rest
    of that text stays one piece.

    A null text counts as empty: no ids. ``decoded`` is null unless ``decode`` is set.
    Repeated rows give repeated results. Other columns of ``docs`` are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary, whatever the corpus
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encoded(df: DataFrame, keys: list[str], schema: str) -> DataFrame:
        def rows():
            codec = Codec(vocabulary.value)

            def convert(batch):
                ids = [codec.encode(text) for text in batch["text"].to_pylist()]
                return {k: batch[k] for k in keys} | {
                    "n_tokens": [len(x) // 4 for x in ids], "ids": ids,
                    "decoded": [codec.decode(x) if decode else None for x in ids]}
            return convert
        return map_rows(df, rows, f"{schema}, n_tokens long, ids binary, decoded binary")

    short = encoded(docs.filter(F.length("text") <= chunk_chars), ["doc_id"], "doc_id long")
    long = docs.filter(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id())
    pieces = encoded(_stitched(long, chunk_chars, overlap), ["row", "doc_id", "piece"],
                     "row long, doc_id long, piece long")

    def join_pieces(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        joined = [b"".join(x or b"" for x in table[k].to_pylist()) for k in ("ids", "decoded")]
        return pa.table({"doc_id": table["doc_id"].slice(0, 1), "n_tokens": pa.array([len(joined[0]) // 4], pa.int64()),
                         "ids": pa.array([joined[0]], pa.binary()),
                         "decoded": pa.array([joined[1] if decode else None], pa.binary())})

    return short.unionByName(pieces.groupBy("row").applyInArrow(join_pieces, short.schema))


def _stitched(long: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """``row``, ``doc_id``, ``piece``, ``text``: texts cut at boundaries of their pre-tokens."""
    def cut():
        def convert(batch):
            out = [(row, doc, at // chunk_chars, at, text[at:at + chunk_chars + overlap])
                   for row, doc, text in zip(*(batch[k].to_pylist() for k in ("row", "doc_id", "text")), strict=True)
                   for at in range(0, max(len(text) - overlap, 1), chunk_chars)]
            return dict(zip(("row", "doc_id", "chunk", "start", "text"), zip(*out, strict=True), strict=True))
        return convert

    def pre_tokenise():
        splits = regex.compile(PATTERN).finditer

        def convert(batch):
            heads, tails = [], []
            for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True):
                at = [m.start() for m in splits(text)]
                heads.append([start + x for x in at if x < overlap])
                tails.append([start + x for x in at if chunk_chars <= x <= len(text) - _LOOKAHEAD])
            return {k: batch[k] for k in ("row", "doc_id", "chunk", "start", "text")} | {"heads": heads, "tails": tails}
        return convert

    chunks = map_rows(long, cut, "row long, doc_id long, chunk long, start long, text string")
    chunks = map_rows(chunks.repartition("row", "chunk"), pre_tokenise,
                      "row long, doc_id long, chunk long, start long, text string, heads array<long>, tails array<long>")
    by_row = Window.partitionBy("row").orderBy("chunk")
    common = F.array_min(F.array_intersect("heads", F.lag("tails").over(by_row)))
    chunks = (chunks.withColumn("common", common)
              .withColumn("lost", F.max(F.col("common").isNull() & (F.col("chunk") > 0)).over(by_row)))
    # After an overlap without a common boundary, chunks follow on where the one before them ends.
    begin = F.when(F.col("chunk") == 0, F.col("start")).when(
        F.col("lost"), F.col("start") + overlap).otherwise(F.col("common"))
    chunks = chunks.withColumn("begin", begin)
    end = F.coalesce(F.lead("begin").over(by_row), F.col("start") + F.length("text"))
    pieces = chunks.withColumn("piece", F.sum(F.when(F.col("lost"), 0).otherwise(1)).over(by_row)).select(
        "row", "doc_id", "piece", "chunk",
        F.substring("text", (F.col("begin") - F.col("start") + 1).cast("int"), (end - F.col("begin")).cast("int")).alias("text"))
    return pieces.groupBy("row", "piece").agg(
        F.first("doc_id").alias("doc_id"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "text"))), lambda x: x["text"]), "").alias("text"))
