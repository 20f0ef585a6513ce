"""Removes words of passages that also stand in an earlier document, found by windows of words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.text import map_rows, stored, window_hashes, word_hashes, word_memo

WINDOW = 50
GRAM = 8  # words of a minimiser


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def super_kmers(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of every run of windows that share one."""
    if len(hashes) < window:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
    minimisers = _minima(window_hashes(hashes, gram), window - gram + 1)
    starts = np.flatnonzero(np.concatenate([[True], minimisers[1:] != minimisers[:-1]]))
    sizes = np.diff(np.append(starts, len(minimisers)))
    most = window - gram + 1  # a minimiser that recurs within a window can hold longer runs together
    if sizes.max() > most:
        starts = np.concatenate([np.arange(s, s + n, most) for s, n in zip(starts, sizes, strict=True)])
        sizes = np.diff(np.append(starts, len(minimisers)))
    return starts, sizes, minimisers[starts].view(np.int64)


def repeated_windows(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``digest``, ``runs``: runs of windows (``start``, ``mask``) that also start in a document with a smaller id.

    Bit i of the mask stands for the window that starts i words after ``start``.

    Consecutive windows that share a minimiser form a super-k-mer. Minimisers that occur in one
    document alone cannot belong to a repeated window, and their super-k-mers stay at home. The
    others travel as packed strings to the bucket of their minimiser, where equal strings
    become one with the smallest id that has it. Only buckets that are left with different
    strings are unpacked to windows, which meet as 128-bit values.
    """
    keyed = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("digest"), "text")

    def survey():
        memo = word_memo()

        def convert(batch):
            found = [np.unique(super_kmers(word_hashes(t.split(), memo), window, gram)[2]) for t in batch["data"].to_pylist()]
            sizes = [len(x) for x in found]
            return {k: np.repeat(batch[k].to_numpy(), sizes) for k in ("doc_id", "digest")} | {"minimiser": np.concatenate(found)}
        return convert

    as_bytes = keyed.select("doc_id", "digest", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    minimisers = stored(docs.sparkSession, map_rows(as_bytes, survey, "doc_id long, digest long, minimiser long"), "minimisers")
    shared = minimisers.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b")
    wanted = minimisers.join(shared, "minimiser").groupBy("doc_id", "digest").agg(F.collect_set("minimiser").alias("wanted"))

    def pack():
        memo = word_memo()

        def convert(batch):
            out = []
            for doc, digest, data, wanted in zip(*(batch[k].to_pylist() for k in ("doc_id", "digest", "data", "wanted")), strict=True):
                words = data.split()
                starts, sizes, minimiser = super_kmers(word_hashes(words, memo), window, gram)
                for i in np.flatnonzero(np.isin(minimiser, wanted)):
                    at, n = int(starts[i]), int(sizes[i])
                    out.append((doc, digest, int(minimiser[i]), at, n, b" ".join(words[at:at + n + window - 1])))
            return dict(enumerate(zip(*out, strict=True))) if out else None
        return convert

    packed = stored(docs.sparkSession, map_rows(
        as_bytes.join(wanted, ["doc_id", "digest"]), pack,
        "doc_id long, digest long, minimiser long, start long, n long, words binary").withColumn("id", F.xxhash64("words")), "super-kmers")
    string = ["minimiser", "id"]
    strings = packed.groupBy(string).agg(F.min("doc_id").alias("first"))
    # Where all strings of a bucket are equal, they share all their windows and need no unpacking.
    mixed = strings.groupBy("minimiser").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("minimiser")
    mixed = packed.join(mixed, "minimiser").groupBy(*string, "words").agg(F.min("doc_id").alias("first"))

    def unpack():
        memos = word_memo(1), word_memo(2)

        def convert(batch):
            words = [x.split() for x in batch["words"].to_pylist()]
            low, high = ([window_hashes(word_hashes(x, memo), window).view(np.int64) for x in words] for memo in memos)
            sizes = [len(x) for x in low]
            return {k: np.repeat(batch[k].to_numpy(), sizes) for k in ("minimiser", "id", "first")} | {
                "bit": np.concatenate([np.arange(n) for n in sizes]), "low": np.concatenate(low), "high": np.concatenate(high)}
        return convert

    windows = stored(docs.sparkSession, map_rows(
        mixed.select(*string, "first", "words"), unpack,
        "minimiser long, id long, first long, bit int, low long, high long"), "windows")
    earliest = windows.groupBy("low", "high").agg(F.min("first").alias("earliest"))
    masks = (windows.join(earliest, ["low", "high"]).filter("earliest < first").groupBy(string)
             .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("earlier")))
    every = F.expr("shiftleft(1L, cast(n as int)) - 1")
    return (packed.select("doc_id", "digest", *string, "start", "n").join(strings, string).join(masks, string, "left")
            .withColumn("mask", F.when(F.col("doc_id") > F.col("first"), every).otherwise(F.col("earlier")))
            .filter("mask != 0").groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "mask")).alias("runs")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words left, joined by one blank.

    A word is removed if a window of ``window`` consecutive words covers it whose words also
    start in a document with a smaller ``doc_id``. Windows are judged on the input. Words are
    what ASCII white space separates, unchanged. A null text has none. Rows without
    an id keep all their words and take none from others; rows that repeat an id do not take
    from each other. Other columns of ``docs`` are not read.
    """
    runs = repeated_windows(docs, window, gram)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))

    def rows():
        def convert(batch):
            n_words, n_removed, texts = [], [], []
            for data, runs in zip(batch["data"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                words = data.split()
                if runs:
                    edges = np.zeros(len(words) + 1, int)
                    for run in runs:
                        at = [run["start"] + i for i in range(64) if run["mask"] >> i & 1]
                        np.add.at(edges, at, 1)
                        np.add.at(edges, [x + window for x in at], -1)
                    left = [w for w, n in zip(words, np.cumsum(edges), strict=False) if not n]
                else:
                    left = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                texts.append(b" ".join(left))
            return {"doc_id": batch["doc_id"], "n_words": n_words, "n_removed": n_removed, "text": texts}
        return convert

    out = map_rows(keyed.join(runs, ["doc_id", "digest"], "left"), rows, "doc_id long, n_words long, n_removed long, text binary")
    return out.withColumn("text", F.col("text").cast("string"))
