"""Hard negatives against a full comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, id int, score int"


def _expected(rows: list[tuple]) -> set[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors, out = np.array([r[2] for r in rows]), set()
    for k in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[k]
        order = [i for i in np.lexsort((ids, -scores)) if i != k]
        for p in [i for i in order if labels[i] == labels[k]][:5]:
            fit = [i for i in order if labels[i] != labels[k] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(int(ids[k]), int(ids[p]), rank, int(ids[n]), int(scores[p]), int(scores[n])) for rank, n in enumerate(fit[:10], 1)}
    return out


@pytest.fixture
def rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 9)) * 100
    data = [(i, int(i % 6), (centres[i % 6] + centres[i % 4] + rng.normal(size=9) * 30).astype(int).tolist()) for i in range(400)]
    return data + [(400 + i, i % 3, data[3][2]) for i in range(150)]  # many equal vectors


def test_negatives_equal_a_full_comparison(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_NEAR", 60)
    monkeypatch.setattr(hard_negatives, "_PAGE", 40)
    odd = [(None, 1, [1] * 9), (1000, None, [1] * 9), (1010, 1, None), (1020, 1, [None] * 9)]
    table = spark.createDataFrame([r + (7, 7) for r in rows + odd], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows)


def test_large_components_short_vectors_and_empty_tables(spark):
    big = 1 << 30
    table = spark.createDataFrame([(0, 1, [big, 3], 0, 0), (1, 1, [big], 0, 0), (2, 2, [big // 2, 1], 0, 0), (3, 2, [], 0, 0)], SCHEMA)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in mined.collect()] == [(0, 1, 1, 2, big * big, big * big // 2 + 3)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).collect() == []
    assert hard_negatives.mine_hard_negatives(table, F.lit(None).cast("boolean")).collect() == []


def test_cells_come_in_falling_order_of_what_they_can_hold(spark, rows):
    packed = spark.createDataFrame([(i, label, np.array(v, np.int64).tobytes()) for i, label, v in rows], "id long, label long, data binary")
    index, pages = hard_negatives.build_index(packed, 9)
    anchor = np.array(rows[0][2])
    bounds = [bound for bound, _ in index.cells(anchor)]
    assert bounds == sorted(bounds, reverse=True) and len(bounds) == (index.rows > 0).sum()
    assert bounds[0] >= max(int(np.dot(anchor, v)) for _, _, v in rows)
    assert pages.select(F.explode("rows")).count() == len(rows)


def test_visits_of_many_anchors_leave_in_small_pieces(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_PAGE", 20)
    monkeypatch.setattr(hard_negatives, "_VISITS", 50)
    packed = [(i, label, np.array(v, np.int16).tobytes()) for i, label, v in rows]
    index, pages = hard_negatives.build_index(spark.createDataFrame(packed, "id long, label long, data binary"), 9)
    ids, labels, data = (pa.array(x) for x in zip(*packed, strict=True))
    everything = pa.array([[{"slot": 1, "low": -(1 << 62), "high": 1 << 62}]] * len(packed))
    batch = {"id": ids, "label": labels, "data": data, "slots": everything}
    pieces = [p for later in (False, True) for p in hard_negatives._visits(index, 9, later)()(batch)]
    assert max(len(p["page"]) for p in pieces) < 50 + index.pages.max()
    visits = {(int(page), i) for p in pieces for page, i in zip(p["page"], p["id"].to_pylist(), strict=True)}
    assert len(visits) == sum(len(p["page"]) for p in pieces) == len(packed) * pages.count()


def test_numbers_are_packed_as_narrow_as_they_allow():
    assert [hard_negatives._width(*ends).itemsize for ends in [(0, 127), (0, 128), (-129, 0), (-5, 1 << 15), (0, (1 << 63) - 1)]] == [1, 2, 2, 4, 8]
