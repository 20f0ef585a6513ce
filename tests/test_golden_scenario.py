"""The five-batch scenario, loaded batch by batch into an empty warehouse."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from feeds import feed, golden_rows
from starload.plans.warehouse import Warehouse

ADD, OVER = "Type 2 (Add Row)", "Type 1 (Overwrite)"


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    report = wh.load(feed(spark, golden_rows()), batches_per_commit=1)
    assert report.batches == 5 and len(report.commits) == 5
    return wh


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_dimension(loaded):
    got = rows(loaded.table("customer"), "customer_key", "customer_id", "full_name", "address_line1",
               "postal_code")
    assert got == [
        (0, None, None, None, None),
        (1, 100001, "Aldous Huxley", "1100 Congress Ave", "78701"),
        (2, 100002, "Ernest Hemingway", "1100 Congress Ave", "78701"),
        (3, 100002, "Gertrud Stein", "1600 Pennsylvania Ave", "20500"),
        (4, 200001, "Thomas S Eliot", "1100 Congress Ave", "78701"),
    ]


def test_date_dimension(loaded):
    got = rows(loaded.table("date"), "date_key", "date", "month", "month_name", "quarter", "year")
    assert got[0] == (0, None, None, None, None, None)
    assert got[1:] == [
        (1, dt.date(2013, 1, 1), 1, "January", 1, 2013),
        (2, dt.date(2013, 1, 2), 1, "January", 1, 2013),
        (3, dt.date(2014, 1, 1), 1, "January", 1, 2014),
        (4, dt.date(2014, 2, 1), 2, "February", 1, 2014),
    ]


def test_product_dimension(loaded):
    got = rows(loaded.table("product"), "product_key", "product_id", "description", "price")
    assert got == [
        (0, None, None, None),
        (1, 300001, "Brave New World", Decimal("9.9500")),
        (2, 300002, "Old Man and the Sea", Decimal("11.9500")),
        (3, 300010, "Brave New World - Revisited", Decimal("14.9500")),
        (4, 300002, "Old Man and the Sea", Decimal("19.9500")),
        (5, 400010, "The Second-Order Mind", Decimal("14.9500")),
    ]


def test_fact(loaded):
    got = rows(loaded.table("fact"), "order_number", "customer_key", "date_key", "product_key",
               "datetime_utc", "amount")
    assert got == [
        (1, 1, 2, 3, dt.datetime(2013, 1, 2, 1, 2), Decimal("16.1800")),
        (2, 2, 1, 2, dt.datetime(2013, 1, 1, 2, 4), Decimal("12.9400")),
        (3, 3, 3, 4, dt.datetime(2014, 1, 1, 1, 2), Decimal("21.6000")),
        (4, 3, 4, 3, dt.datetime(2014, 2, 1, 1, 2), Decimal("16.1800")),
        (10, 4, 4, 5, dt.datetime(2014, 2, 1, 12, 2), Decimal("16.1800")),
    ]


def test_audit_log(loaded):
    audit = loaded.table("audit")
    got = sorted((r["change_type"], r["table_name"], r["row_key"], r["row_data"])
                 for r in audit.collect())
    expected = sorted([
        (ADD, "DimCustomer", 1, "<CustomerID>100001</CustomerID>"),
        (ADD, "DimCustomer", 2, "<CustomerID>100002</CustomerID>"),
        (ADD, "DimDate", 1, "<Date>2013-01-01</Date>"),
        (ADD, "DimProduct", 1, "<ProductID>300001</ProductID>"),
        (ADD, "DimProduct", 2, "<ProductID>300002</ProductID>"),
        (ADD, "FactOrder", None, "<OrderNumber>1</OrderNumber>"),
        (ADD, "FactOrder", None, "<OrderNumber>2</OrderNumber>"),
        (ADD, "DimDate", 2, "<Date>2013-01-02</Date>"),
        (ADD, "DimProduct", 3, "<ProductID>300010</ProductID>"),
        (OVER, "FactOrder", None, "<OrderNumber>1</OrderNumber>"),
        (ADD, "DimCustomer", 3, "<CustomerID>100002</CustomerID>"),
        (ADD, "DimDate", 3, "<Date>2014-01-01</Date>"),
        (ADD, "DimProduct", 4, "<ProductID>300002</ProductID>"),
        (ADD, "FactOrder", None, "<OrderNumber>3</OrderNumber>"),
        (OVER, "DimCustomer", 3, "<CustomerID>100002</CustomerID>"),
        (ADD, "DimDate", 4, "<Date>2014-02-01</Date>"),
        (ADD, "DimProduct", 5, "<ProductID>400010</ProductID>"),
        (ADD, "FactOrder", None, "<OrderNumber>4</OrderNumber>"),
        (ADD, "FactOrder", None, "<OrderNumber>10</OrderNumber>"),
        (ADD, "DimCustomer", 4, "<CustomerID>200001</CustomerID>"),
        (OVER, "DimProduct", 5, "<ProductID>400010</ProductID>"),
        (OVER, "FactOrder", None, "<OrderNumber>10</OrderNumber>"),
    ])
    assert got == expected
    seqs = [r["audit_seq"] for r in audit.orderBy("audit_seq").collect()]
    assert seqs == list(range(1, 23))


def test_audit_sequence_follows_batches(loaded):
    by_seq = loaded.table("audit").orderBy("audit_seq").collect()
    batch_sizes = [7, 3, 4, 5, 3]
    start = 0
    times = []
    for size in batch_sizes:
        chunk = by_seq[start:start + size]
        times.append({r["audit_time"] for r in chunk})
        start += size
    assert all(len(t) == 1 for t in times)
    assert [next(iter(t)) for t in times] == sorted(next(iter(t)) for t in times)


def test_state_after_batch_four(spark):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    wh.load(feed(spark, golden_rows()), upto_batch=4)
    fact = {r["order_number"]: r for r in wh.table("fact").collect()}
    assert fact[10]["customer_key"] == 0
    product = {r["product_key"]: r for r in wh.table("product").collect()}
    assert product[5]["description"] is None


def test_set_based_load_equals_batch_by_batch(spark, loaded):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    wh.load(feed(spark, golden_rows()))
    for table in ["customer", "product", "date", "fact"]:
        a = sorted(map(tuple, wh.table(table).collect()), key=repr)
        b = sorted(map(tuple, loaded.table(table).collect()), key=repr)
        assert a == b, table
    cols = ["change_type", "table_name", "row_key", "row_data", "audit_seq"]
    a = sorted(tuple(r[c] for c in cols) for r in wh.table("audit").collect())
    b = sorted(tuple(r[c] for c in cols) for r in loaded.table("audit").collect())
    assert a == b
