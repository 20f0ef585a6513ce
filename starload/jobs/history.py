"""Jobs that follow orders, customers and months through time and through loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import accepted, feed, incremental_run, warehouse
from starload.operators import batches as B
from starload.operators import history as H
from starload.operators.facts import resolve_keys


def order_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state each order passed through in the incremental load, with the batches between which it held."""
    loaded = incremental_run(spark, base_dir).warehouse
    resolved = resolve_keys(B.stage_times(accepted(spark, base_dir)), *[loaded.table(t) for t in ("customer", "date", "product")])
    return H.order_states(warehouse(spark, base_dir)["fact"], resolved)


def order_backlog_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders still parked on an unknown member after each accepted batch."""
    batches = B.accepted_batch_ids(B.validate_batches(feed(spark, base_dir)))
    return H.backlog_by_batch(order_state_history(spark, base_dir), batches)


def load_batch_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows applied, inserts and overwrites of each batch of the incremental load, by table."""
    run = incremental_run(spark, base_dir)
    return run.warehouse.batch_changes(run.start)


def restated_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months whose totals the incremental load changes, with the figures before and after."""
    loaded = incremental_run(spark, base_dir).warehouse
    return H.restated_months(warehouse(spark, base_dir), {t: loaded.table(t) for t in ("fact", "date")})


def customer_address_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each customer address was in use, by the orders of the existing warehouse."""
    tables = warehouse(spark, base_dir)
    return H.address_periods(tables["fact"], tables["customer"])


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each quarter order again in later quarters."""
    tables = warehouse(spark, base_dir)
    return H.customer_retention(tables["fact"], tables["customer"])


def sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, customers and amount by year, quarter and state, with subtotals and a grand total."""
    tables = warehouse(spark, base_dir)
    return H.sales_rollup(tables["fact"], tables["customer"], tables["date"])
