"""Histories and comparisons: order states, late-data backlog, address periods, retention, restated months.

A hot customer or order never has to fit one task: long sequences are cut into
days or blocks of batches, which are summed up first and then chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import any_differs
from starload.operators.facts import FACT_VALUES, order_chain
from starload.operators.reports import monthly_order_totals
from starload.session import checkpoint_root

_BLOCK = 4096  # batch ids that are added up in one window
_PARKED = {"unknown_customer": "customer_key", "unknown_date": "date_key", "unknown_product": "product_key"}


def order_states(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every state an order passed through, with the batches between which it held.

    ``resolved`` holds the orders of all batches with surrogate keys. Neighbouring equal states are
    one. ``from_batch`` is NULL for the stored row, ``to_batch`` while a state is current.
    """
    kept = order_chain(fact, resolved).filter(F.col("batch_id").isNull() | F.col("action").isNotNull())
    following = F.lead("batch_id").over(Window.partitionBy("order_number").orderBy(F.col("batch_id").asc_nulls_first()))
    return kept.select("order_number", F.col("batch_id").alias("from_batch"), following.alias("to_batch"), *FACT_VALUES)


def running_totals(df: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Replace whole-number columns by their sums up to and including each row, in the order of a unique whole number.

    Sums run within blocks of the order column, then over one row for each block.
    """
    blocks = df.withColumn("_block", F.floor(F.col(order) / _BLOCK).cast("bigint"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.groupBy("_block").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        "_block", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    upto = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return blocks.join(sums, "_block").select(
        *[(F.sum(c).over(upto) + F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])


def backlog_by_batch(states: DataFrame, batches: DataFrame) -> DataFrame:
    """Orders parked on an unknown member after each batch, from what each batch changed.

    ``states`` come from :func:`order_states`; ``batches`` has the ``batch_id`` of every batch applied.
    """
    now = F.struct(*[(F.col(key) == model.UNKNOWN_KEY).cast("bigint").alias(c) for c, key in _PARKED.items()])
    w = Window.partitionBy("order_number").orderBy(F.col("from_batch").asc_nulls_first())
    flags = states.select("order_number", "from_batch", now.alias("now")).select("from_batch", "now", F.lag("now").over(w).alias("was"))

    def parked(side: str):
        return F.coalesce(F.greatest(*[F.col(side)[c] for c in _PARKED]), F.lit(0))

    changes = flags.select(
        "from_batch", *[(F.col("now")[c] - F.coalesce(F.col("was")[c], F.lit(0))).alias(c) for c in _PARKED],
        F.greatest(parked("now") - parked("was"), F.lit(0)).alias("newly_parked"),
        F.greatest(parked("was") - parked("now"), F.lit(0)).alias("repaired"))
    counts = ["newly_parked", "repaired", *_PARKED]
    checkpoint_root(states.sparkSession)
    # One row for each batch, read twice below: kept, so that the states are worked out once.
    per_batch = changes.groupBy(F.col("from_batch").alias("batch_id")).agg(*[F.sum(c).alias(c) for c in counts]).checkpoint(eager=True)
    start = per_batch.filter("batch_id is null").first()  # the orders stored before the first batch
    each = batches.join(per_batch, "batch_id", "left").select(
        "batch_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    totals = running_totals(each.withColumn("parked_orders", F.col("newly_parked") - F.col("repaired")), "batch_id",
                            ["parked_orders", *_PARKED])

    def with_start(c: str, stored: str):
        return (F.col(c) + F.lit(start[stored] if start else 0)).cast("bigint").alias(c)

    return totals.select("batch_id", with_start("parked_orders", "newly_parked"), *[with_start(c, c) for c in _PARKED],
                         F.col("newly_parked").cast("bigint"), F.col("repaired").cast("bigint"))


def _known_customers(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Facts with a time and a known customer, and the customer's version."""
    versions = customer.filter(F.col("customer_id").isNotNull() & (F.col("customer_key") != model.UNKNOWN_KEY))
    return fact.filter(F.col("datetime_utc").isNotNull()).select("order_number", "customer_key", "datetime_utc").join(
        versions.select("customer_key", "customer_id", "address_line1", "postal_code"), "customer_key")


def address_periods(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """When each customer address was in use: runs of neighbouring orders on the same customer version.

    Orders follow their time, then their number. A return to an earlier address starts a new period. Runs are
    found within the days of a customer; one row for each day then tells how many periods came before it.
    """
    place = F.struct("datetime_utc", "order_number")
    day = ["customer_id", "day"]
    in_day = Window.partitionBy(*day).orderBy("datetime_utc", "order_number")
    orders = _known_customers(fact, customer).withColumn("day", F.to_date("datetime_utc"))
    starts = F.coalesce((F.col("customer_key") != F.lag("customer_key").over(in_day)).cast("bigint"), F.lit(0))
    orders = orders.withColumn("start", starts).withColumn("run", F.sum("start").over(in_day))
    days = orders.groupBy(*day).agg(F.min_by("customer_key", place).alias("first"), F.max_by("customer_key", place).alias("last"),
                                    F.max("run").alias("runs"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    opens = (~F.col("first").eqNullSafe(F.lag("last").over(by_day))).cast("bigint")
    days = days.withColumn("opens", opens).select(
        *day, (F.sum(F.col("opens") + F.col("runs")).over(by_day) - F.col("runs")).alias("before"))
    periods = orders.join(days, day).groupBy("customer_id", (F.col("before") + F.col("run")).alias("period_no")).agg(
        *[F.first(c).alias(c) for c in ("customer_key", "address_line1", "postal_code")],
        F.min("datetime_utc").alias("valid_from"), F.count(F.lit(1)).alias("orders"))
    following = periods.select("customer_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["customer_id", "period_no"], "left").select(
        "customer_id", "period_no", "customer_key", "address_line1", "postal_code", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "orders")


def customer_retention(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Customers by the quarter of their first order: how many order again in each later quarter."""
    quarter = (F.year("datetime_utc") * 4 + F.quarter("datetime_utc") - 1).alias("quarter")
    active = _known_customers(fact, customer).groupBy("customer_id", quarter).agg(F.count(F.lit(1)).alias("orders"))
    first = active.groupBy("customer_id").agg(F.min("quarter").alias("cohort"))
    cells = active.join(first, "customer_id").groupBy("cohort", "quarter").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    sizes = cells.filter("quarter = cohort").select("cohort", F.col("customers").alias("cohort_size"))
    start = F.make_date(F.floor(F.col("cohort") / 4).cast("int"), F.col("cohort") % 4 * 3 + 1, F.lit(1))
    return cells.join(sizes, "cohort").select(
        start.alias("cohort_start"), (F.col("quarter") - F.col("cohort")).cast("int").alias("quarters_after"), "cohort_size",
        "customers", "orders", (F.col("customers") / F.col("cohort_size")).alias("share"))


def restated_months(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Months whose number of orders or total amount differs between two states of the warehouse.

    Both hold the tables ``fact`` and ``date``. Orders without a known date form a group of their own.
    """
    old, new = (monthly_order_totals(tables["fact"], tables["date"]) for tables in (before, after))
    old = old.select(*[F.col(c).alias(f"_{c}") for c in old.columns])
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    figures = {"orders_before": "_orders", "orders_after": "orders", "amount_before": "_total_amount", "amount_after": "total_amount"}
    rows = old.join(new, same, "full_outer").select(
        F.coalesce("year", "_year").alias("year"), F.coalesce("month", "_month").alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint" if "orders" in c else model.MONEY_SUM).alias(name) for name, c in figures.items()])
    return rows.filter(any_differs([(F.col("orders_before"), F.col("orders_after")), (F.col("amount_before"), F.col("amount_after"))]))


def sales_rollup(fact: DataFrame, customer: DataFrame, date: DataFrame) -> DataFrame:
    """Orders, distinct customers and amount by year, quarter and state, with subtotals and a grand total.

    ``level`` tells a subtotal from a group whose year, quarter or state is NULL. Orders are first added up for each
    customer, so that only customers are counted distinctly.
    """
    levels = {"state": ["year", "quarter", "state_province"], "quarter": ["year", "quarter"], "year": ["year"], "total": []}
    days = date.select("date_key", "year", "quarter")  # bounded by the storable date range
    each = (fact.select("customer_key", "date_key", "amount").join(F.broadcast(days), "date_key")
            .join(customer.select("customer_key", "customer_id", "state_province"), "customer_key")
            .groupBy(*levels["state"], "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    depth = F.grouping("year") + F.grouping("quarter") + F.grouping("state_province")
    totals = each.groupingSets([[F.col(c) for c in by] for by in levels.values()], *levels["state"]).agg(
        F.element_at(F.lit(list(levels)), depth.cast("int") + 1).alias("level"), F.sum("n").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").alias("customers"), F.sum("amount").cast(model.MONEY_SUM).alias("total_amount"))
    return totals.select("level", *levels["state"], "orders", "customers", "total_amount")
