"""Edge cases of the load: change tests, version keys, late data, rounding, rejection."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeds import ADDRESS_A, ADDRESS_B, change, feed
from starload import model
from starload.operators import dimensions as D
from starload.operators.checks import (
    check_change_domains, check_fact_foreign_keys, check_warehouse_domains)
from starload.operators.staging import parse_lines, quarantined_rows
from starload.plans.warehouse import InjectedFailure, OutOfOrderBatch, Warehouse


def new_warehouse(spark):
    return Warehouse.create(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def customer_dim(spark, rows):
    return spark.createDataFrame(rows, model.DIM_CUSTOMER)


def test_state_only_change_overwrites_unless_legacy(spark):
    dim = customer_dim(spark, [(0, None, None, None, None, None, None),
                               (1, 7, "Ann", "Main St", "York", "111", "NY")])
    changes = feed(spark, [change(1, 1, customer_id=7, name="Ann",
                                  address=("Main St", "York", "111", "NJ"))])
    full = D.merge_dimension(dim, changes, model.CUSTOMER)
    assert [r["change_type"] for r in full.changes.collect()] == [model.TYPE1_LABEL]
    assert by_key(full.dimension, "customer_key")[1]["state_province"] == "NJ"
    legacy = D.merge_dimension(dim, changes, model.CUSTOMER_LEGACY)
    assert legacy.changes.count() == 0
    assert by_key(legacy.dimension, "customer_key")[1]["state_province"] == "NY"


def test_new_postal_code_is_a_new_version_and_one_fact(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [
        change(1, 1, customer_id=7, name="Ann", address=("Main St", "York", "111", "NY")),
        change(2, 2, customer_id=7, name="Ann", address=("Main St", "York", "222", "NY")),
    ]))
    customers = wh.table("customer").filter("customer_id = 7").collect()
    assert sorted(r["postal_code"] for r in customers) == ["111", "222"]
    fact = by_key(wh.table("fact"), "order_number")
    keys = {r["postal_code"]: r["customer_key"] for r in customers}
    assert fact[2]["customer_key"] == keys["222"] and fact[1]["customer_key"] == keys["111"]
    assert wh.table("fact").count() == 2


def test_returning_to_an_old_address_reuses_its_key(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [
        change(1, 1, customer_id=7, name="Ann", address=ADDRESS_A),
        change(2, 2, customer_id=7, name="Ann", address=ADDRESS_B),
        change(3, 3, customer_id=7, name="Ann", address=ADDRESS_A),
    ]), batches_per_commit=1)
    customers = wh.table("customer").filter("customer_id = 7").collect()
    assert len(customers) == 2
    key_a = next(r["customer_key"] for r in customers if r["address_line1"] == ADDRESS_A[0])
    assert by_key(wh.table("fact"), "order_number")[3]["customer_key"] == key_a


def test_collapse_takes_each_columns_minimum(spark):
    changes = feed(spark, [
        change(1, 1, customer_id=7, name="Ann", address=("Main St", "York", "111", "NY")),
        change(1, 2, customer_id=7, name="Zoe", address=("Main St", "Bath", "111", "NY")),
    ])
    rows = D.collapse(changes, model.CUSTOMER).collect()
    assert len(rows) == 1
    assert (rows[0]["full_name"], rows[0]["city"], rows[0]["rows"]) == ("Ann", "Bath", 2)


def test_resent_order_with_nulls_is_a_full_replacement(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [
        change(1, 1, customer_id=7, name="Ann", address=ADDRESS_A, time="01-01-2020 10:00:00",
               amount="5.00", product_id=9, description="Pen", price="1.00"),
        change(2, 1, time="01-01-2020 10:00:00", product_id=9, price="1.00"),
    ]), batches_per_commit=1)
    fact = by_key(wh.table("fact"), "order_number")[1]
    assert fact["customer_key"] == 0 and fact["amount"] == Decimal("0")
    product = wh.table("product").filter("product_id = 9").collect()
    assert [r["description"] for r in product] == [None]


def test_null_price_is_a_version_of_its_own(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [
        change(1, 1, product_id=9, description="Pen"),
        change(2, 2, product_id=9, description="Pen"),
        change(3, 3, product_id=9, description="Pen", price="2.50"),
    ]))
    prices = sorted((r["price"] is None, r["price"]) for r in
                    wh.table("product").filter("product_id = 9").collect())
    assert prices == [(False, Decimal("2.5000")), (True, None)]


def test_later_batch_wins_even_with_an_earlier_time(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [
        change(1, 1, time="06-01-2020 10:00:00", amount="5"),
        change(2, 1, time="01-01-2020 10:00:00", amount="7"),
    ]))
    fact = by_key(wh.table("fact"), "order_number")[1]
    assert fact["datetime_utc"] == dt.datetime(2020, 1, 1, 10, 0)
    assert fact["amount"] == Decimal("7")


def test_minute_rounding_and_next_day_dates(spark):
    wh = new_warehouse(spark)
    times = [dt.datetime(2020, 3, 1, 1, 2, 29, 998000), dt.datetime(2020, 3, 1, 1, 2, 29, 999000),
             dt.datetime(2020, 12, 31, 23, 59, 30)]
    wh.load(feed(spark, [change(1, i + 1, time=t) for i, t in enumerate(times)]))
    fact = by_key(wh.table("fact"), "order_number")
    assert fact[1]["datetime_utc"] == dt.datetime(2020, 3, 1, 1, 2)
    assert fact[2]["datetime_utc"] == dt.datetime(2020, 3, 1, 1, 3)
    assert fact[3]["datetime_utc"] == dt.datetime(2021, 1, 1, 0, 0)
    dates = by_key(wh.table("date"), "date_key")
    assert dates[fact[3]["date_key"]]["date"] == dt.date(2021, 1, 1)
    assert dates[fact[3]["date_key"]]["year"] == 2021


def test_case_insensitive_matching_is_opt_in(spark):
    dim = customer_dim(spark, [(0, None, None, None, None, None, None),
                               (1, 7, "Ann", "Main St", "York", "111", "NY")])
    changes = feed(spark, [change(1, 1, customer_id=7, name="ANN ",
                                  address=("MAIN ST ", "YORK", "111", "NY"))])
    exact = D.merge_dimension(dim, changes, model.CUSTOMER).dimension
    assert exact.filter("customer_id = 7").count() == 2
    folded = D.merge_dimension(dim, changes, model.CUSTOMER_CI)
    rows = folded.dimension.filter("customer_id = 7").collect()
    assert len(rows) == 1 and rows[0]["address_line1"] == "Main St"
    assert folded.changes.count() == 0


def test_invalid_batches_are_rejected_whole(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [
        change(1, 1, customer_id=7, name="Ann", address=ADDRESS_A),
        change(2, 2, customer_id=8, name="Bob", address=ADDRESS_A),
        change(2, 2, customer_id=8, name="Bob", address=ADDRESS_A),
        change(3, None, customer_id=9, name="Cy", address=ADDRESS_A),
        change(3, 3, customer_id=9, name="Cy", address=ADDRESS_A),
        change(4, 4, customer_id=10, name="x" * 65, address=ADDRESS_A),
        change(5, 5, customer_id=11, time=dt.datetime(2080, 1, 1)),
    ]))
    assert sorted(r["customer_id"] for r in wh.table("customer").collect()
                  if r["customer_id"] is not None) == [7]
    assert [r["order_number"] for r in wh.table("fact").collect()] == [1]
    assert wh.done_batches().count() == 1


def test_empty_and_repeated_last_batch_change_nothing(spark):
    wh = new_warehouse(spark)
    rows = [change(1, 1, customer_id=7, name="Ann", address=ADDRESS_A, time="01-01-2020 10:00:00",
                   amount="5", product_id=9, description="Pen", price="1")]
    wh.load(feed(spark, rows))
    before = wh.head()
    assert wh.load(feed(spark, [])).batches == 0
    assert wh.load(feed(spark, rows)).batches == 0
    wh.load(feed(spark, rows), reapply_last=True)
    assert wh.audit_since(before).count() == 0
    for table in ["customer", "product", "date", "fact"]:
        assert sorted(map(tuple, wh.table(table).collect()), key=repr) == \
            sorted(map(tuple, wh.table(table, before).collect()), key=repr)


def test_reapplying_the_last_batch_leaves_pending_ones_for_the_next_load(spark):
    wh = new_warehouse(spark)
    rows = [change(batch, batch, customer_id=7, name="Ann", address=ADDRESS_A) for batch in range(1, 5)]
    wh.load(feed(spark, rows), upto_batch=2)
    assert wh.load(feed(spark, rows), reapply_last=True).batches == 1
    assert wh.table("fact").count() == 2
    assert wh.load(feed(spark, rows)).batches == 2
    assert wh.table("fact").count() == 4


def test_landing_values_with_a_line_break_are_bad(spark):
    # Made up for this test: every value ends in a line break that does not belong to it.
    line = ("a.csv", 1, "7\n", "Ann", "x", "y", "z", "w", "5", "01-02-2020 10:00:00\n", "2\n", "9", "Pen", "1", dt.datetime(2020, 1, 4))
    parsed = parse_lines(spark.createDataFrame([line], model.RAW_CHANGE_LINES))
    assert [r["reasons"] for r in quarantined_rows(parsed).collect()] == [["bad_number", "bad_time"]]


def test_failed_load_stays_invisible_and_retries_cleanly(spark):
    wh = new_warehouse(spark)
    first = [change(1, 1, customer_id=7, name="Ann", address=ADDRESS_A, time="01-01-2020 10:00:00")]
    wh.load(feed(spark, first))
    committed = wh.head()
    second = first + [change(2, 2, customer_id=8, name="Bob", address=ADDRESS_B,
                             time="01-02-2020 10:00:00")]
    with pytest.raises(InjectedFailure):
        wh.load(feed(spark, second), fail_after="audit")
    assert wh.head() == committed
    assert wh.table("fact").count() == 1
    third = second + [change(3, 3, customer_id=9, name="Cy", address=ADDRESS_B,
                             time="01-03-2020 10:00:00")]
    wh.load(feed(spark, third), batches_per_commit=1)
    appended = wh.audit_since(committed).collect()
    payloads = sorted(r["row_data"] for r in appended if r["table_name"] == "FactOrder")
    assert payloads == ["<OrderNumber>2</OrderNumber>", "<OrderNumber>3</OrderNumber>"]
    assert sorted(r["batch_id"] for r in wh.done_batches().collect()) == [1, 2, 3]


def test_late_batch_is_refused(spark):
    wh = new_warehouse(spark)
    wh.load(feed(spark, [change(2, 2, amount="1")]))
    with pytest.raises(OutOfOrderBatch):
        wh.load(feed(spark, [change(1, 1, amount="1")]))


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [change(1, i, customer_id=i % 37, name=f"n{i % 5}",
                   address=(f"{i % 3} St", "City", None if i % 4 == 0 else f"{i % 2}", "S"),
                   time=dt.datetime(2020, 1, 1) + dt.timedelta(days=i % 50), product_id=i % 11,
                   price=str(i % 3)) for i in range(1, 400)]
    results = []
    for parts in (1, 17):
        wh = new_warehouse(spark)
        shuffled = feed(spark, rows).orderBy(F.rand(parts)).repartition(parts)
        wh.load(shuffled)
        results.append({t: sorted(map(tuple, wh.table(t).collect()), key=repr)
                        for t in ["customer", "product", "date", "fact"]})
    assert results[0] == results[1]


def test_checks_report_planted_violations(spark):
    changes = feed(spark, [change(1, 1, address=("x" * 33, "c", "p", "s")),
                           change(1, 2, time=dt.datetime(2080, 1, 1))])
    found = sorted((r["column_name"], r["rule"]) for r in check_change_domains(changes).collect())
    assert found == [("customer_address_line1", "too_wide"), ("order_datetime_utc", "out_of_range")]
    fact = spark.createDataFrame([(1, 5, 0, None, 0, Decimal("1"), None)], model.FACT_ORDER)
    customers = customer_dim(spark, [(0, None, None, None, None, None, None)])
    dates = spark.createDataFrame([(0, None, None, None, None, None)], model.DIM_DATE)
    products = spark.createDataFrame([(0, None, None, None)], model.DIM_PRODUCT)
    orphans = check_fact_foreign_keys(fact, customers, dates, products).collect()
    assert [(r["dimension"], r["missing_key"]) for r in orphans] == [("customer", 5)]
    late = spark.createDataFrame(
        [(1, 0, 0, dt.datetime(2080, 1, 1), 0, Decimal("1"), None)], model.FACT_ORDER)
    assert [r["column_name"] for r in check_warehouse_domains(customers, products, late).collect()] \
        == ["datetime_utc"]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        wh = new_warehouse(spark)
        before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        wh.load(feed(spark, [change(1, 1, time=dt.datetime(2020, 12, 31, 23, 59, 30))]))
        fact = by_key(wh.table("fact"), "order_number")[1]
        assert fact["datetime_utc"] == dt.datetime(2021, 1, 1, 0, 0)
        assert by_key(wh.table("date"), "date_key")[fact["date_key"]]["date"] == dt.date(2021, 1, 1)
        stamped = {r["audit_time"] for r in wh.table("audit").collect()}
        assert len(stamped) == 1
        assert abs((stamped.pop() - before).total_seconds()) < 600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_adopted_dimensions_get_a_missing_unknown_member(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = Warehouse.create(spark, f"{root}/old")
    paths = {}
    for table in ("customer", "product", "date", "fact", "audit"):
        rows, paths[table] = old.table(table), f"{root}/tables/{table}"
        (rows.filter("customer_key <> 0") if table == "customer" else rows).write.parquet(paths[table])
    wh = Warehouse.adopt(spark, f"{root}/wh", paths)
    assert [tuple(r) for r in wh.table("customer").collect()] == [(0, *[None] * (len(model.DIM_CUSTOMER) - 1))]
    assert wh.table("product").inputFiles()[0].startswith(f"file://{paths['product']}")
    assert wh.table("audit").count() == 0 and wh.head().key_max["customer"] == 0
