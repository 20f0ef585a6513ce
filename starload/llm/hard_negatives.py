"""Mines hard negatives: rows of other labels that score just below an anchor's positives, by an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text import map_rows, stored

#: Rows from which the codebooks are learned; all rows are indexed.
SAMPLE = 20_000
_CODES = 256  # most codes of a half
_PAGE = 4096  # rows that are scored at once
_ANCHORS = 512  # anchors that are scored at once
_VISITS = 1 << 14  # visits to pages that leave a task at once
_NEAR = 4096  # rows that an anchor looks at before it knows how good a row must be
_FAR = 1 << 62
_EXACT = 1 << 53
_SLOTS = "array<struct<slot: int, low: bigint, high: bigint>>"


@dataclass
class MultiIndex:
    """Two codebooks, one for each half of the vectors; a pair of codes is a cell, whose rows lie in numbered pages."""

    centres: list[np.ndarray]
    radii: list[np.ndarray]  # of each code: the distance of the farthest row
    rows: np.ndarray  # by cell
    first_page: np.ndarray
    pages: np.ndarray

    def cells(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """All cells with rows and the most that a row in them can score with the vector, best first."""
        halves = np.split(vector.astype(float), [self.centres[0].shape[1]])
        most = [c @ h + r * np.linalg.norm(h) for c, h, r in zip(self.centres, halves, self.radii, strict=True)]
        margin = 1 + 1e-9 * sum(np.abs(m).max() for m in most)  # for rounding
        order = [np.argsort(-m, kind="stable") for m in most]
        a, b = (m[o].tolist() for m, o in zip(most, order, strict=True))
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = int(order[0][i] * len(b) + order[1][j])
            if self.rows[cell]:
                yield margin - bound, cell


def _codebook(points: np.ndarray, codes: int, steps: int = 8) -> np.ndarray:
    """Centres by k-means."""
    points = np.unique(points, axis=0)
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(steps):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def _vectors(data: list[bytes], size: int) -> np.ndarray:
    """Vectors of ``size`` whole numbers; their bytes tell how wide a number is."""
    return np.frombuffer(b"".join(data), f"i{len(data[0]) // size}").reshape(len(data), size).astype(np.int64)


def _width(low: int, high: int) -> np.dtype:
    """The narrowest signed type for numbers from ``low`` to ``high``."""
    return np.min_scalar_type(min(low, -high - 1, -1))


def build_index(rows: DataFrame, size: int, sample: int = SAMPLE) -> tuple[MultiIndex, DataFrame]:
    """The index of ``id``, ``label``, ``data`` and its pages, at most about ``_PAGE`` rows each.

    A cell with many rows has many pages, so that a frequent vector does not make a large one.
    """
    n = rows.count()
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, sample / n)).select("data").collect()
    drawn = _vectors([r.data for r in drawn], size).astype(float) if drawn else np.zeros((1, size))
    codes = min(_CODES, max(1, round((n / _PAGE * 4) ** 0.5)))
    half = size // 2
    centres = [_codebook(part, codes) for part in np.split(drawn, [half], axis=1)]

    def place():
        def convert(batch):
            vectors = np.split(_vectors(batch["data"].to_pylist(), size).astype(float), [half], axis=1)
            found = [_nearest(v, c) for v, c in zip(vectors, centres, strict=True)]
            far = [np.linalg.norm(v - c[k], axis=1) for v, c, k in zip(vectors, centres, found, strict=True)]
            return {k: batch[k] for k in ("id", "label", "data")} | {
                "a": found[0], "b": found[1], "far_a": far[0], "far_b": far[1]}
        return convert

    placed = stored(rows.sparkSession, map_rows(
        rows, place, "id long, label long, data binary, a int, b int, far_a double, far_b double"), "cells")
    shape = [len(c) for c in centres]
    counts, radii = np.zeros(shape[0] * shape[1], int), [np.zeros(k) for k in shape]
    for r in placed.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("far_a").alias("x"), F.max("far_b").alias("y")).collect():
        counts[r.a * shape[1] + r.b] = r.n  # one row for each cell
        radii[0][r.a], radii[1][r.b] = max(radii[0][r.a], r.x), max(radii[1][r.b], r.y)
    pages = -(-counts // _PAGE)
    first = np.cumsum(pages) - pages
    where = rows.sparkSession.createDataFrame(
        [(i // shape[1], i % shape[1], int(first[i]), int(pages[i])) for i in np.flatnonzero(counts).tolist()], "a int, b int, first int, pages int")
    page = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("pages"))).cast("int")
    packed = placed.join(F.broadcast(where), ["a", "b"]).groupBy(page.alias("page")).agg(
        F.collect_list(F.struct("id", "label", "data")).alias("rows"))
    return MultiIndex(centres, radii, counts, first, pages), stored(rows.sparkSession, packed, "pages")


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products."""
    if a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < _EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _visits(index: MultiIndex, size: int, later: bool):
    """For :func:`map_rows`: the pages that each anchor visits, first or ``later``, with what is asked of them.

    An anchor may visit every page, so the visits of many anchors leave in pieces.
    """
    def rows():
        def asked(batch, out):
            at, page = (np.array(x) for x in zip(*out, strict=True))
            return {"page": page} | {k: batch[k].take(at) for k in ("id", "label", "data", "slots")}

        def convert(batch):
            out = []
            for at, (data, slots) in enumerate(zip(batch["data"].to_pylist(), batch["slots"].to_pylist(), strict=True)):
                seen, least = 0, min(s["low"] for s in slots)
                for bound, cell in index.cells(_vectors([data], size)[0]):
                    if bound < least:
                        break
                    if (seen >= _NEAR) == later:
                        out += [(at, int(index.first_page[cell]) + k) for k in range(index.pages[cell])]
                    elif not later:
                        break
                    seen += int(index.rows[cell])
                    if len(out) >= _VISITS:
                        yield asked(batch, out)
                        out = []
            if out:
                yield asked(batch, out)
        return convert
    return rows


def _search(anchors: DataFrame, index: MultiIndex, pages: DataFrame, size: int, parts: int, best: int, same_label: bool) -> DataFrame:
    """``anchor``, ``slot``, ``id``, ``score``, ``rank``: the ``best`` rows in each window of scores of an anchor.

    ``anchors`` has ``id``, ``label``, ``data`` and ``slots``, the windows. An anchor first looks at the cells that promise most. The
    scores found there tell how good a row must be; cells that cannot hold such a row are never visited.
    """
    def score():
        def convert(batch):
            out = []
            for asking, page in zip(batch["anchors"], batch["rows"], strict=True):
                asking, page = asking.values, page.values
                ids, labels = page.field("id").to_numpy(), page.field("label").to_numpy()
                scores = _scores(_vectors(asking.field("data").to_pylist(), size), _vectors(page.field("data").to_pylist(), size))
                for anchor, label, slots, values in zip(asking.field("id").to_pylist(), asking.field("label").to_pylist(),
                                                        asking.field("slots").to_pylist(), scores, strict=True):
                    fit = np.flatnonzero(((labels == label) == same_label) & (ids != anchor) & (values >= min(s["low"] for s in slots)))
                    fit = fit[np.lexsort((ids[fit], -values[fit]))]
                    falling = -values[fit]
                    for s in slots:
                        start, end = np.searchsorted(falling, -s["high"]), np.searchsorted(falling, -s["low"], "right")
                        out += [(anchor, s["slot"], int(ids[k]), int(values[k])) for k in fit[start:min(end, start + best)]]
            return dict(enumerate(zip(*out, strict=True))) if out else None
        return convert

    def found(asking: DataFrame, later: bool) -> DataFrame:
        visits = map_rows(asking, _visits(index, size, later), f"page int, id long, label long, data binary, slots {_SLOTS}")
        part = F.pmod(F.xxhash64("id"), F.lit(parts))
        # One shuffle by page serves the grouping and the join.
        together = visits.repartition("page").groupBy("page", part.alias("part")).agg(
            F.collect_list(F.struct("id", "label", "data", "slots")).alias("anchors"))
        return map_rows(together.join(pages, "page").select("anchors", "rows"), score, "anchor long, slot int, id long, score long")

    in_slot = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(in_slot)).filter(F.col("rank") <= best)

    spark = anchors.sparkSession
    near = stored(spark, ranked(found(anchors, later=False)), "near")
    least = near.filter(F.col("rank") == best).groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("least"))
    raised = F.transform("slots", lambda s: F.struct(
        s["slot"].alias("slot"), F.greatest(s["low"], F.element_at("least", s["slot"])).alias("low"), s["high"].alias("high")))
    rest = found(anchors.join(least, "id", "left").withColumn("slots", raised).select("id", "label", "data", "slots"), later=True)
    return stored(spark, ranked(near.drop("rank").unionByName(rest)), "found")


def _percent(percent: int) -> Column:
    """So many percent of the score, rounded down, without leaving 64 bits."""
    return F.expr(f"(score - pmod(score, 100L)) div 100 * {percent} + floor(pmod(score, 100L) * {percent} / 100)")


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        sample: int = SAMPLE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; the condition ``anchors`` picks the anchors among them.
    A score is the inner product with the anchor, which must fit 64 bits; equal scores rank by ``vec_id``. The positives of an
    anchor are its best other rows of the same label. Each gets the best rows of other labels that score between
    ``low`` and ``high`` percent of it. Rows with a null id, label, vector or component take no part; shorter vectors end
    in zeros. An anchor without positives or negatives gives no rows. The result is exact.
    """
    spark = rows.sparkSession
    used = rows.filter("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    size, low_end, high_end = used.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if not size:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    width = _width(int(low_end or 0), int(high_end or 0))

    def pack():
        def convert(batch):
            data = []
            for vector in batch["vector"]:
                padded = np.zeros(size, width)
                padded[:len(vector)] = vector.values.to_numpy()
                data.append(padded.tobytes())
            return {"id": batch["id"], "label": batch["label"], "data": data, "anchor": batch["anchor"]}
        return convert

    packed = stored(spark, map_rows(used.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")), pack, "id long, label long, data binary, anchor boolean"), "vectors")
    index, pages = build_index(packed.drop("anchor"), size, sample)
    asking = packed.filter("anchor").drop("anchor")
    parts = -(-asking.count() // _ANCHORS) or 1
    everything = F.array(F.struct(F.lit(1).alias("slot"), F.lit(-_FAR).alias("low"), F.lit(_FAR).alias("high")))
    near = _search(asking.withColumn("slots", everything), index, pages, size, parts, positives, True)
    window = F.struct(F.col("rank").alias("slot"), (-_percent(-low)).alias("low"), _percent(high).alias("high"))
    windows = near.withColumn("window", window).filter("window.low <= window.high").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list("window").alias("slots"))
    far = _search(asking.join(windows, "id"), index, pages, size, parts, negatives, False)
    chosen = near.select("anchor", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(chosen, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
