"""Jobs that merge the accepted change feed, taken as one change set, into the
existing warehouse: dimension merges, their previews, and the fact upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.jobs.common import accepted, fact_columns, warehouse
from starload.operators import batches as B
from starload.operators import dimensions as D
from starload.operators import facts as FT
from starload.operators.audit import stamp_audit
from starload.operators.keys import max_value
from starload.session import scratch_path


def collapse_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One source row per customer version, each descriptive column at its minimum."""
    c = D.collapse(accepted(spark, base_dir), model.CUSTOMER)
    return c.select("customer_id", "address_line1", "postal_code", "full_name", "city",
                    "state_province", "rows")


def collapse_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One source row per product version with the minimum description."""
    c = D.collapse(accepted(spark, base_dir), model.PRODUCT)
    return c.select("product_id", "price", "description", "rows")


def _write_merge(spark: SparkSession, name: str, change: D.DimensionChange, schema,
                 audit_base: int) -> DataFrame:
    """Persist a merged dimension and its audit rows; return the written dimension."""
    root = scratch_path(spark, name)
    change.dimension.select(*[f.name for f in schema.fields]).write.parquet(f"{root}/dimension")
    stamped, _ = stamp_audit(change.changes.withColumn("batch_id", F.lit(0).cast("bigint")),
                             audit_base, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    stamped.write.parquet(f"{root}/audit")
    if change.plan is not None:
        change.plan.unpersist()
    return spark.read.schema(schema).parquet(f"{root}/dimension")


def _written(spark: SparkSession, name: str, rows: DataFrame, *changes: D.DimensionChange) -> DataFrame:
    """``rows`` from a table of their own, so that the cached plans of the merges behind them can go."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    for change in changes:
        change.plan.unpersist()
    return spark.read.schema(rows.schema).parquet(path)


def _merge_customers(spark: SparkSession, base_dir: str, spec: model.DimensionSpec,
                     name: str) -> DataFrame:
    wh = warehouse(spark, base_dir)
    change = D.merge_dimension(wh["customer"], accepted(spark, base_dir), spec)
    return _write_merge(spark, name, change, model.DIM_CUSTOMER, max_value(wh["audit"], "audit_seq"))


def merge_dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer merge: new address versions add rows, changed name/city/state overwrite."""
    return _merge_customers(spark, base_dir, model.CUSTOMER, "merge-customer")


def merge_dim_customer_ci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer merge matching text regardless of case and trailing blanks."""
    return _merge_customers(spark, base_dir, model.CUSTOMER_CI, "merge-customer-ci")


def merge_dim_customer_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer merge whose change test ignores a change of state alone."""
    return _merge_customers(spark, base_dir, model.CUSTOMER_LEGACY, "merge-customer-legacy")


def merge_dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product merge: a new price adds a row, a changed description overwrites."""
    wh = warehouse(spark, base_dir)
    change = D.merge_dimension(wh["product"], accepted(spark, base_dir), model.PRODUCT)
    return _write_merge(spark, "merge-product", change, model.DIM_PRODUCT,
                        max_value(wh["audit"], "audit_seq"))


def merge_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add unseen order dates with month, month name, quarter and year."""
    wh = warehouse(spark, base_dir)
    staged = B.stage_times(accepted(spark, base_dir))
    change = D.merge_dates(wh["date"], staged, batch_id=0)
    return _write_merge(spark, "merge-date", change, model.DIM_DATE,
                        max_value(wh["audit"], "audit_seq"))


def classify_customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview of the customer merge: insert, update or nothing per collapsed version."""
    wh = warehouse(spark, base_dir)
    change = D.merge_dimension(wh["customer"], accepted(spark, base_dir), model.CUSTOMER)
    rows = change.classified.select(
        "customer_key", "action", "customer_id", "address_line1", "postal_code",
        F.col("new_full_name").alias("full_name"), F.col("new_city").alias("city"),
        F.col("new_state_province").alias("state_province"),
        "old_full_name", "old_city", "old_state_province")
    return _written(spark, "customer-changes", rows, change)


def classify_product_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview of the product merge: insert, update or nothing per collapsed version."""
    wh = warehouse(spark, base_dir)
    change = D.merge_dimension(wh["product"], accepted(spark, base_dir), model.PRODUCT)
    rows = change.classified.select(
        "product_key", "action", "product_id", "price",
        F.col("new_description").alias("description"), "old_description")
    return _written(spark, "product-changes", rows, change)


def fill_late_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored versions whose missing descriptive values the change set supplies."""
    wh = warehouse(spark, base_dir)
    change_set = accepted(spark, base_dir)
    cust = D.merge_dimension(wh["customer"], change_set, model.CUSTOMER)
    prod = D.merge_dimension(wh["product"], change_set, model.PRODUCT)
    filled = (D.fill_late_attributes(cust.classified, model.CUSTOMER)
              .unionByName(D.fill_late_attributes(prod.classified, model.PRODUCT)))
    return _written(spark, "late-attributes", filled, cust, prod)


def _resolved(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The net change set with surrogate keys from the merged dimensions."""
    wh = warehouse(spark, base_dir)
    change_set = accepted(spark, base_dir)
    customers = D.merge_dimension(wh["customer"], change_set, model.CUSTOMER)
    products = D.merge_dimension(wh["product"], change_set, model.PRODUCT)
    dates = D.merge_dates(wh["date"], B.stage_times(change_set)).dimension
    net = B.stage_times(B.net_change_set(change_set, FT.ORDER_COLUMNS)).drop("batch_id")
    resolved = FT.resolve_keys(net, customers.dimension, dates, products.dimension)
    return _written(spark, "resolved-orders", resolved, customers, products), wh


def resolve_fact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each changed order with surrogate keys, unknown members as key 0."""
    resolved, _ = _resolved(spark, base_dir)
    return resolved.select("order_number", "customer_key", "date_key", "datetime_utc",
                           "product_key", "amount")


def classify_fact_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview of the fact upsert: new, changed or unchanged per order."""
    resolved, wh = _resolved(spark, base_dir)
    return FT.classify_fact(wh["fact"], resolved).select("order_number", "action")


def upsert_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the resolved net changes into the order fact; nothing is deleted."""
    resolved, wh = _resolved(spark, base_dir)
    change = FT.upsert_fact(wh["fact"], resolved)
    root = scratch_path(spark, "upsert-fact")
    change.fact.write.parquet(f"{root}/fact")
    stamped, _ = stamp_audit(change.changes, max_value(wh["audit"], "audit_seq"),
                             dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    stamped.write.parquet(f"{root}/audit")
    change.plan.unpersist()
    return fact_columns(spark.read.schema(model.FACT_ORDER).parquet(f"{root}/fact"))


def early_arriving_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed orders loaded before their customer, date or product was known."""
    resolved, _ = _resolved(spark, base_dir)
    return FT.early_arriving(resolved)


def repair_late_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored facts on an unknown member that the change set moves to a real one."""
    resolved, wh = _resolved(spark, base_dir)
    return FT.repaired_facts(wh["fact"], resolved)
