"""Streaming loads over landing folders holding one file per batch or per delivery."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feeds import feed, golden_rows
from starload import model
from starload.operators import staging as S
from starload.plans.warehouse import Warehouse
from starload.streaming.changes import run_change_stream
from starload.streaming.landing import LandingSink, run_landing_stream

ARROW_CHANGES = pa.schema([
    ("batch_id", pa.int64()), ("customer_id", pa.int64()), ("customer_full_name", pa.string()),
    ("customer_address_line1", pa.string()), ("customer_city", pa.string()),
    ("customer_postal_code", pa.string()), ("customer_state_province", pa.string()),
    ("order_number", pa.int64()), ("order_datetime_utc", pa.timestamp("us")),
    ("order_amount", pa.decimal128(19, 4)), ("product_id", pa.int64()),
    ("product_description", pa.string()), ("product_price", pa.decimal128(19, 4)),
])
ARROW_LINES = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64())]
    + [(c, pa.string()) for c in model.CHANGE_COLUMNS]
    + [("received_at", pa.timestamp("us"))])


def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def publish(folder: Path, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    """Write one landing file; files appear in order, as a producer publishes them."""
    folder.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, folder / f"{name}.parquet")
    time.sleep(0.05)


def publish_batches(folder: Path, rows: list[tuple], order: list[int] | None = None) -> None:
    batches = sorted({r[0] for r in rows})
    for b in order or batches:
        publish(folder, f"batch-{b:05d}", [r for r in rows if r[0] == b], ARROW_CHANGES)


def snapshot(wh: Warehouse) -> dict:
    out = {t: sorted(map(tuple, wh.table(t).collect()), key=repr)
           for t in ["customer", "product", "date", "fact"]}
    out["audit"] = sorted((r["change_type"], r["table_name"], r["row_key"], r["row_data"])
                          for r in wh.table("audit").collect())
    return out


@pytest.fixture(scope="module")
def batch_result(spark):
    wh = Warehouse.create(spark, str(scratch() / "wh"))
    wh.load(feed(spark, golden_rows()))
    return snapshot(wh)


def test_stream_equals_batch_load(spark, batch_result):
    root = scratch()
    publish_batches(root / "landing", golden_rows())
    wh = Warehouse.create(spark, str(root / "wh"))
    run_change_stream(spark, str(root / "landing"), wh, str(root / "checkpoint"),
                      max_files_per_trigger=2)
    assert wh.head().version == 3
    assert snapshot(wh) == batch_result


def test_stream_resumes_after_a_killed_micro_batch(spark, batch_result):
    root = scratch()
    publish_batches(root / "landing", golden_rows())
    wh = Warehouse.create(spark, str(root / "wh"))
    with pytest.raises(StreamingQueryException):
        run_change_stream(spark, str(root / "landing"), wh, str(root / "checkpoint"),
                          max_files_per_trigger=1, fail_in_epoch=2)
    assert sorted(r["batch_id"] for r in wh.done_batches().collect()) == [1, 2]
    run_change_stream(spark, str(root / "landing"), wh, str(root / "checkpoint"),
                      max_files_per_trigger=1)
    assert snapshot(wh) == batch_result
    assert wh.table("audit").count() == 22


def test_stream_refuses_a_batch_older_than_one_applied(spark):
    root = scratch()
    publish_batches(root / "landing", golden_rows()[:3], order=[2, 1])
    wh = Warehouse.create(spark, str(root / "wh"))
    with pytest.raises(StreamingQueryException, match="arrived after"):
        run_change_stream(spark, str(root / "landing"), wh, str(root / "checkpoint"),
                          max_files_per_trigger=1)
    assert sorted(r["batch_id"] for r in wh.done_batches().collect()) == [2]


def test_landing_stream_drops_redelivered_files(spark):
    root = scratch()
    # Made-up landing lines: one good line, one bad time, two lines sharing an order.
    first = [
        ("a.csv", 1, "7", "Ann", "Main St", "York", "111", "NY", "1", "01-02-2020 10:00:31", "5.5",
         "9", "Pen", "1.25"),
        ("a.csv", 2, "8", "Bob", "Main St", "York", "111", "NY", "2", "02-30-2020 10:00:00", "1",
         "9", "Pen", "1.25"),
        ("a.csv", 3, "", "", "", "", "", "", "3", "", "", "", "", ""),
        ("a.csv", 4, " 9 ", "Cy", "x", "y", "z", "w", "3", "01-02-2020 10:00:00", "$1", "9", "", "1"),
    ]
    second = [("b.csv", 1, "7", "Ann", "Main St", "York", "111", "NY", "5", "01-03-2020 11:00:00",
               "2", "9", "Pen", "1.25")]
    stamp = [dt.datetime(2020, 1, 4)]
    publish(root / "landing", "a-1", [r + tuple(stamp) for r in first], ARROW_LINES)
    publish(root / "landing", "b-1", [r + tuple(stamp) for r in second], ARROW_LINES)
    publish(root / "landing", "a-2", [r + tuple(stamp) for r in first], ARROW_LINES)
    sink = LandingSink.create(spark, str(root / "sink"))
    run_landing_stream(spark, str(root / "landing"), sink, str(root / "checkpoint"),
                       max_files_per_trigger=1)
    staged = sorted((r["file_name"], r["line_no"]) for r in sink.staged().collect())
    quarantine = sorted((r["file_name"], r["line_no"], tuple(r["reasons"]))
                        for r in sink.quarantine().collect())
    raw = spark.read.schema(model.RAW_CHANGE_LINES).parquet(str(root / "landing"))
    parsed = S.parse_lines(S.distinct_lines(raw))
    assert staged == sorted((r["file_name"], r["line_no"]) for r in S.staged_rows(parsed).collect())
    assert quarantine == sorted((r["file_name"], r["line_no"], tuple(r["reasons"]))
                                for r in S.quarantined_rows(parsed).collect())
    assert staged == [("a.csv", 1), ("b.csv", 1)]
    assert quarantine == [("a.csv", 2, ("bad_time",)), ("a.csv", 3, ("repeated_order",)),
                          ("a.csv", 4, ("bad_number", "repeated_order"))]


def test_continuous_stream_picks_up_new_files(spark, batch_result):
    root = scratch()
    rows = golden_rows()
    publish_batches(root / "landing", [r for r in rows if r[0] <= 2])
    wh = Warehouse.create(spark, str(root / "wh"))
    query = run_change_stream(spark, str(root / "landing"), wh, str(root / "checkpoint"),
                              processing_time="1 second")
    try:
        query.processAllAvailable()
        publish_batches(root / "landing", [r for r in rows if r[0] > 2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert snapshot(wh) == batch_result


def test_landing_stream_reads_only_folders_of_its_files(spark):
    root = scratch()
    # Made-up landing lines, one for each of many files.
    lines = [(f"{i}.csv", 1, "7", "Ann", "Main St", "York", "111", "NY", str(i), "01-02-2020 10:00:31", "5.5", "9", "Pen", "1.25",
              dt.datetime(2020, 1, 4)) for i in range(60)]
    sink = LandingSink.create(spark, str(root / "sink"))
    sink.write_epoch(spark.createDataFrame(lines, model.RAW_CHANGE_LINES), 0)
    again = spark.createDataFrame(lines[:2], model.RAW_CHANGE_LINES)
    needed = {r["file_name"] for r in again.collect()}
    folders = {f.parent for f in (root / "sink" / "staged").rglob("*.parquet")}
    others = [f for f in folders if needed.isdisjoint(pq.read_table(f, partitioning=None)["file_name"].to_pylist())]
    assert len(others) > 30
    for folder in others:  # damaged on purpose: reading one of them would fail
        for file in folder.glob("*.parquet"):
            file.write_bytes(b"damaged")
    assert sorted(map(tuple, sink.seen(again).collect())) == [("0.csv", 1), ("1.csv", 1)]
    sink.write_epoch(again, 1)
    assert {f.parent for f in (root / "sink" / "staged").rglob("*.parquet")} == folders
