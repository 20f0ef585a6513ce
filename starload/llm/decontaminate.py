"""Finds passages of benchmark items in documents, so that these can be kept out of training."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.text import Memo, map_rows, window_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.75
_BLOCKS, _BLOCK_BITS = 4, 16
_BLOCK_RADIUS = 3
#: Fingerprints of 64 bits this near always agree to within _BLOCK_RADIUS bits in one of the four blocks.
RADIUS = _BLOCKS * (_BLOCK_RADIUS + 1) - 1
ITEMS_AT_ONCE = 2000
_STRIP = re.compile(rb"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$")


def normal_word_memo() -> Memo:
    """Hashes of words without outer punctuation; 0 for those that have nothing else."""
    def compute(word: bytes) -> int:
        word = _STRIP.sub(b"", word)
        return xxhash.xxh3_64_intdigest(word) or 1 if word else 0
    return Memo(compute)


def normal_hashes(text: str, memo: Memo) -> np.ndarray:
    hashes = word_hashes(text.lower().encode("utf-8", "replace").split(), memo)
    return hashes[hashes != 0]


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit SimHash of the ``size`` words from each start."""
    low, high = int(starts.min()), int(starts.max()) + size
    bits = np.unpackbits(hashes[low:high].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0, dtype=np.int32)])
    signs = sums[starts - low + size] - sums[starts - low] > 0
    return np.packbits(signs, axis=1).view(">u8").ravel().astype(np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two shingle lists in which each shingle weighs as often as it occurs."""
    shingles, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(shingles)), np.bincount(at[len(a):], minlength=len(shingles))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class BenchmarkIndex:
    """Fingerprints of benchmark items, looked up by blocks of their bits."""

    def __init__(self, items: list[tuple[int, str]]):
        memo = normal_word_memo()
        words = [(item, normal_hashes(text, memo)) for item, text in items]
        words = [(item, h) for item, h in words if len(h) >= WORDS]
        self.ids = [item for item, _ in words]
        self.sizes = np.array([len(h) for _, h in words], int)
        self.shingles = [window_hashes(h, WORDS) for _, h in words]
        prints = np.array([fingerprints(h, np.array([0]), len(h))[0] for _, h in words], np.uint64)
        self.prints = prints
        # Every value within the block radius of an item's block leads to the item.
        masks = np.array([sum(1 << b for b in c) for n in range(_BLOCK_RADIUS + 1)
                          for c in itertools.combinations(range(_BLOCK_BITS), n)], np.int64)
        self.tables = []
        for block in range(_BLOCKS):
            values = (_block(prints, block)[:, None] ^ masks).ravel()
            order = np.argsort(values, kind="stable")
            self.tables.append((np.searchsorted(values[order], np.arange((1 << _BLOCK_BITS) + 1)),
                                (order // len(masks)).astype(np.int32)))
        # Which item sizes a shingle points at; a window without any shingle of an item cannot be similar to it.
        pairs = sorted({(int(s), int(n)) for shingles, n in zip(self.shingles, self.sizes, strict=True) for s in shingles})
        self.known = np.array([s for s, _ in pairs], np.uint64)
        self.known_sizes = np.array([n for _, n in pairs], int)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.known & np.uint64((1 << 20) - 1)] = True

    def search(self, hashes: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """By item: similarity, first word and number of words of the most similar window."""
        if len(hashes) < WORDS or not self.ids:
            return {}
        shingles = window_hashes(hashes, WORDS)
        hits = np.flatnonzero(self.filter[shingles & np.uint64((1 << 20) - 1)])
        left = np.searchsorted(self.known, shingles[hits], "left")
        right = np.searchsorted(self.known, shingles[hits], "right")
        starts: dict[int, set[int]] = {}
        for at, lo, hi in zip(hits, left, right, strict=True):
            for size in self.known_sizes[lo:hi]:
                starts.setdefault(int(size), set()).update(range(max(0, at - size + WORDS), at + 1))
        best: dict[int, tuple[float, int, int]] = {}
        for size, at in starts.items():
            window = min(size, len(hashes))
            if window < SIMILARITY * size:
                continue
            where = np.array(sorted({min(x, len(hashes) - window) for x in at}))
            for w, item in self._near(fingerprints(hashes, where, window), size):
                start = int(where[w])
                similarity = weighted_similarity(shingles[start:start + window - WORDS + 1], self.shingles[item])
                if similarity >= SIMILARITY and similarity > best.get(item, (0.0,))[0]:
                    best[item] = (similarity, start, window)
        return best

    def _near(self, prints: np.ndarray, size: int) -> set[tuple[int, int]]:
        """(window, item) of all items of this size whose fingerprints differ in at most RADIUS bits."""
        near = set()
        for block, (offsets, items) in enumerate(self.tables):
            values = _block(prints, block)
            counts = offsets[values + 1] - offsets[values]
            window = np.repeat(np.arange(len(prints)), counts)
            at = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(offsets[values], counts)
            item = items[at]
            keep = (self.sizes[item] == size) & (np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS)
            near.update(zip(window[keep].tolist(), item[keep].tolist(), strict=True))
        return near


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return (prints >> np.uint64(block * _BLOCK_BITS) & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``: benchmark items found in documents.

    Windows as long as an item slide over each whole text, in lower case and without outer
    punctuation. Windows whose SimHash lies within RADIUS bits of an item's are
    compared exactly, by five-word shingles weighted by their counts; those of at
    least 0.75 count, and the most similar window of each item is reported.

    The benchmark is searched in blocks of about ITEMS_AT_ONCE items, one pass over the
    documents each, so it may be of any size. Null texts and items of fewer than five words
    match nothing; repeated rows give repeated results.
    """
    benchmark = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    blocks = max(1, math.ceil(benchmark.count() / ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        items = [(r.item_id, r.text) for r in benchmark.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        part = _search_block(docs, items)
        found = part if found is None else found.unionByName(part)
    return found


def _search_block(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    def rows():
        index, memo = BenchmarkIndex(items), normal_word_memo()

        def convert(batch):
            out = [(doc, index.ids[item], *match)
                   for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True) if text
                   for item, match in sorted(index.search(normal_hashes(text, memo)).items())]
            return dict(enumerate(zip(*out, strict=True))) if out else None
        return convert

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, item_id long, similarity double, first_word long, n_words long")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; those without an id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
