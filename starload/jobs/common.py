"""Shared plumbing for the jobs: inputs, the accepted feed and warehouse runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starload.operators import batches as B
from starload.plans.warehouse import Commit, Warehouse
from starload.session import scratch_path
from starload.sources import tables


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.order_changes(spark, base_dir)


def accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the change feed's accepted batches, as one change set."""
    return B.accepted_feed(feed(spark, base_dir))


def warehouse(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return tables.warehouse_tables(spark, base_dir)


def adopt_existing(spark: SparkSession, base_dir: str, name: str) -> Warehouse:
    """A warehouse in a fresh folder whose starting state is the existing tables."""
    return Warehouse.adopt(spark, scratch_path(spark, name), tables.warehouse_paths(base_dir))


@dataclass
class Run:
    """A finished load: the warehouse and the commit it started from."""

    warehouse: Warehouse
    start: Commit


def incremental_run(spark: SparkSession, base_dir: str) -> Run:
    """Apply every accepted batch to the existing warehouse, in a folder of its own."""
    wh = adopt_existing(spark, base_dir, "incremental")
    start = wh.head()
    wh.load(feed(spark, base_dir))
    return Run(wh, start)


def initial_run(spark: SparkSession, base_dir: str) -> Run:
    """Load every accepted batch into an empty warehouse, in a folder of its own."""
    wh = Warehouse.create(spark, scratch_path(spark, "initial"))
    start = wh.head()
    wh.load(feed(spark, base_dir))
    return Run(wh, start)


def fact_columns(fact: DataFrame) -> DataFrame:
    return fact.select("order_number", "customer_key", "date_key", "datetime_utc", "product_key",
                       "amount")
