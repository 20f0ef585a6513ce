"""Loads that leave untouched data alone: fact ranges, staging, landing files, batches in several appends."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feeds import ADDRESS_A, ADDRESS_B, change, feed, golden_rows
from starload import model
from starload.operators.dimensions import evolve_dimension
from starload.operators.facts import resolve_keys
from starload.operators.batches import stage_times
from starload.plans.landing_files import load_files, loaded_files
from starload.plans.warehouse import InjectedFailure, Warehouse
from starload.streaming.split_batches import SplitBatches, run_split_stream


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def content(df):
    return sorted(map(str, df.collect()))


def test_a_load_rewrites_only_the_ranges_it_touches(spark):
    wh = Warehouse.create(spark, f"{folder()}/wh")
    wh.orders_per_range = 10
    wh.load(feed(spark, [change(1, n, amount=n) for n in range(-5, 95)]))
    before = {r.range: r.path for r in wh.fact_ranges()}
    assert len(before) == 11
    wh.load(feed(spark, [change(2, 31, amount="7"), change(2, 32, amount="32"), change(2, 500, amount="5")]))
    after = {r.range: r.path for r in wh.fact_ranges()}
    assert {r for r in after if after[r] != before.get(r)} == {3, 50}
    amounts = {r.order_number: r.amount for r in wh.table("fact").collect()}
    assert amounts == {**{n: n for n in range(-5, 95)}, 31: 7, 500: 5}


def test_a_version_stored_twice_keeps_both_rows_and_gives_one_key(spark):
    stored = spark.createDataFrame([(0, *[None] * 6), (4, 7, "Ann", "Main St", "York", "111", "NY"),
                                    (2, 7, "Anne", "Main St", "York", "111", "NY")], model.DIM_CUSTOMER)
    rows = feed(spark, [change(b, b, customer_id=7, name=name, address=("Main St", "York", "111", "NY"))
                        for b, name in ((1, "Anne"), (2, "Anne"), (3, "Bea"))])
    changed = evolve_dimension(stored, rows, model.CUSTOMER, 4)
    assert {r.customer_key: r.full_name for r in changed.dimension.collect()} == {0: None, 2: "Bea", 4: "Bea"}
    assert sorted((r.batch_id, r.row_key) for r in changed.changes.collect()) == [(1, 4), (3, 2), (3, 4)]
    empty = [spark.createDataFrame([], s) for s in (model.DIM_DATE, model.DIM_PRODUCT)]
    resolved = resolve_keys(stage_times(rows), changed.dimension, *empty).collect()
    assert sorted((r.order_number, r.customer_key) for r in resolved) == [(1, 2), (2, 2), (3, 2)]


def test_a_dimension_takes_many_batches_with_one_shuffle_of_its_versions(spark):
    stored = spark.createDataFrame([(1, 7, "Ann", "Main St", "York", "111", "NY")], model.DIM_CUSTOMER)
    rows = feed(spark, [change(b, b, customer_id=c, name=name, address=("Main St", "York", "111", "NY"))
                        for b, c, name in ((1, 7, "Ann"), (2, 9, "Cy"), (3, 8, "Bea"), (4, 9, "Dee"))])
    changed = evolve_dimension(stored, rows, model.CUSTOMER, 1)
    assert {r.customer_key: r.full_name for r in changed.dimension.collect()} == {1: "Ann", 2: "Dee", 3: "Bea"}
    assert sorted((r.batch_id, r.row_key) for r in changed.changes.collect()) == [(2, 2), (3, 3), (4, 2)]
    plan = changed.plan._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
    for df in (changed.dimension, changed.changes):  # keys of new versions are not looked up by their text
        assert "customer_id" not in "".join(x for x in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Join" in x)


def test_columns_that_are_not_compared_change_only_with_those_that_are(spark):
    stored = spark.createDataFrame([(1, 7, "Ann", "Main St", "York", "111", "NY")], model.DIM_CUSTOMER)

    def state_after(*batches):
        rows = feed(spark, [change(i, i, customer_id=7, name=name, address=("Main St", "York", "111", state))
                            for i, (name, state) in enumerate(batches)])
        changed = evolve_dimension(stored, rows, model.CUSTOMER_LEGACY, 1)
        return changed.dimension.first().state_province, changed.changes.count()

    assert state_after(("Ann", "CA")) == ("NY", 0)
    assert state_after(("Bea", "CA"), ("Bea", "TX")) == ("CA", 1)


def test_staging_loses_a_batch_with_the_commit_that_applies_it(spark):
    wh = Warehouse.create(spark, f"{folder()}/wh")
    start = wh.head()
    good, bad = golden_rows(), [change(9, None, amount="1"), change(9, None, amount="1")]
    wh.stage(feed(spark, good[:4]))
    wh.stage(feed(spark, good[4:] + bad))
    with pytest.raises(InjectedFailure):
        wh.load_staged(fail_after="audit")
    assert content(wh.staging()) == content(feed(spark, good + bad))
    assert wh.load_staged(commits=2).batches == 5
    assert content(wh.staging()) == content(feed(spark, bad))
    assert wh.load_staged().batches == 0
    assert content(wh.staging()) == content(feed(spark, bad))
    counts = wh.batch_changes(start).groupBy("table_name").agg(
        F.sum("inserts").alias("i"), F.sum("overwrites").alias("o")).collect()
    audit = wh.table("audit").groupBy("table_name").agg(F.count_if(F.col("change_type") == model.TYPE2_LABEL).alias("i"),
                                                         F.count_if(F.col("change_type") == model.TYPE1_LABEL).alias("o")).collect()
    assert content_of(counts) == content_of(audit)


def content_of(rows):
    return sorted((r.table_name, r.i, r.o) for r in rows)


def test_a_landing_file_loads_once_and_whole(spark):
    wh = Warehouse.create(spark, f"{folder()}/wh")

    def lines(*files):
        rows = [(name, i, *change(0, order, amount=amount)[1:], dt.datetime(2024, 1, day))
                for name, day, orders in files for i, (order, amount) in enumerate(orders)]
        return spark.createDataFrame(rows, model.STAGED_LINES)

    first = lines(("b.csv", 1, [(1, 10), (2, 20)]), ("a.csv", 2, [(2, 21)]))
    with pytest.raises(InjectedFailure):
        load_files(wh, first, first, fail_after="fact")
    assert wh.table("fact").count() == 0 and loaded_files(wh).count() == 0
    assert load_files(wh, first, first).batches == 2
    more = first.unionByName(lines(("c.csv", 1, [(3, 30)]), ("empty.csv", 1, [])))
    assert load_files(wh, more, more).batches == 1
    head = wh.head()
    assert load_files(wh, more, more).batches == 0 and wh.head() == head
    assert {r.order_number: r.amount for r in wh.table("fact").collect()} == {1: 10, 2: 21, 3: 30}
    assert [r.file_name for r in loaded_files(wh).orderBy("batch_id").collect()] == ["b.csv", "a.csv", "c.csv"]


#: Made-up appends: (append, batch, closes, order, amount). Batch 5 closes before batch 4, batch 6 stays open, 7 is invalid.
APPENDS = [(1, 4, False, 1, 10), (1, 5, False, 1, 50), (2, 5, True, 2, 51), (2, 6, False, 9, 90), (3, 4, True, 2, 41),
           (3, 5, False, 3, 52), (4, 7, False, 4, 1), (4, 7, True, 4, 2), (5, 4, True, 8, 80), (5, 8, True, 5, 5)]


@pytest.mark.parametrize("cuts", [[10], [3, 7], [1, 2, 4, 5, 8]])
def test_split_batches_load_the_same_in_any_micro_batches(spark, cuts):
    root = folder()
    rows = [(i, a, b, closes, *change(b, order, amount=amount, customer_id=order, name=str(b), address=(ADDRESS_A, ADDRESS_B)[b % 2])[1:])
            for i, (a, b, closes, order, amount) in enumerate(APPENDS)]
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        if start < end:
            spark.createDataFrame(rows[start:end], model.CHANGE_APPENDS).coalesce(1).write.mode("append").parquet(f"{root}/in")
    wh, store = Warehouse.create(spark, f"{root}/wh"), SplitBatches.create(spark, f"{root}/batches")
    run = dict(source=f"{root}/in", store=store, warehouse=wh, checkpoint=f"{root}/checkpoint", max_files_per_trigger=1)
    if len(cuts) == 2:
        with pytest.raises(Exception, match="failure injected"):
            run_split_stream(spark, fail_in_epoch=1, **run)
    run_split_stream(spark, **run)
    fact = {r.order_number: (r.amount, r.customer_key) for r in wh.table("fact").collect()}
    assert fact == {1: (10, 3), 2: (41, 4), 5: (5, 5)}
    assert sorted(r.row_id for r in store.late_rows().collect()) == [5, 8]
    assert [r.row_id for r in store.open_rows().collect()] == [3]
    assert [r.batch_id for r in store.closed_batches().orderBy("load_id").collect()] == [5, 4, 7, 8]
