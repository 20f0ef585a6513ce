"""Jobs that load the change feed batch by batch into a warehouse.

``load_warehouse_*`` start from an empty warehouse; ``incremental_load_*``
start from the existing tables. Both apply every accepted batch in batch
order, write every table and the audit, and commit each load whole. Every
job does its own load, so its cost and result do not depend on earlier jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import (
    adopt_existing, fact_columns, feed, incremental_run, initial_run)
from starload.operators import audit as A
from starload.operators import batches as B
from starload.operators import checks as V
from starload.operators import reports as R
from starload.plans.warehouse import InjectedFailure


# ----------------------------------------------------------- empty warehouse
def load_warehouse_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact after loading every accepted batch into an empty warehouse."""
    return fact_columns(initial_run(spark, base_dir).warehouse.table("fact"))


def load_warehouse_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension of that load, with reproducible surrogate keys."""
    return initial_run(spark, base_dir).warehouse.table("customer")


def load_warehouse_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension of that load."""
    return initial_run(spark, base_dir).warehouse.table("product")


def load_warehouse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension of that load: one row per order date seen."""
    return initial_run(spark, base_dir).warehouse.table("date")


def load_warehouse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change audit written by that load."""
    return initial_run(spark, base_dir).warehouse.table("audit")


def load_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts and overwrites per table produced by that load."""
    return A.change_counts(initial_run(spark, base_dir).warehouse.table("audit"))


# -------------------------------------------------------- existing warehouse
def incremental_load_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact after applying every accepted batch to the existing warehouse."""
    return fact_columns(incremental_run(spark, base_dir).warehouse.table("fact"))


def incremental_load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension after the incremental load.

    Stored keys are kept; new versions are keyed after the largest stored key.
    """
    return incremental_run(spark, base_dir).warehouse.table("customer")


def incremental_load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension after the incremental load."""
    return incremental_run(spark, base_dir).warehouse.table("product")


def incremental_load_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension after the incremental load: stored dates plus the new order dates."""
    return incremental_run(spark, base_dir).warehouse.table("date")


def incremental_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the audit rows the incremental load appended."""
    run = incremental_run(spark, base_dir)
    return run.warehouse.audit_since(run.start)


def load_then_star_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star report over the warehouse after the incremental load."""
    wh = incremental_run(spark, base_dir).warehouse
    return R.star_report(wh.table("fact"), wh.table("customer"), wh.table("date"),
                         wh.table("product"))


def warehouse_check_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Every integrity check on a warehouse: one row per check with findings."""
    c, p, d, f, a = (tables[k] for k in ["customer", "product", "date", "fact", "audit"])
    findings = {
        "check_fact_primary_key": V.check_fact_primary_key(f),
        "check_dim_primary_keys": V.check_dim_primary_keys(c, p, d),
        "check_customer_version_keys": V.check_version_keys(
            c, ["customer_id", "address_line1", "postal_code"], "customer_key"),
        "check_product_version_keys": V.check_version_keys(p, ["product_id", "price"], "product_key"),
        "check_date_keys": V.check_date_keys(d),
        "check_fact_foreign_keys": V.check_fact_foreign_keys(f, c, d, p),
        "check_warehouse_not_null": V.check_not_null(
            {"dw_customer": c, "dw_product": p, "dw_date": d, "dw_order": f, "dw_audit": a}),
        "check_unknown_members": V.check_unknown_members(c, p, d).filter(~F.col("key0_clean")),
        "check_audit_coverage": V.check_audit_coverage(c, p, d, f, a),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("findings"))
             .select(F.lit(name).alias("check_name"), "findings") for name, df in findings.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("findings") > 0)


def load_then_check_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every integrity check on the warehouse after the incremental load."""
    wh = incremental_run(spark, base_dir).warehouse
    return warehouse_check_counts({k: wh.table(k) for k in
                                   ["customer", "product", "date", "fact", "audit"]})


# ------------------------------------------------------- recovery and replay
def retry_failed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fail the incremental load part-way, run it again, return the appended audit.

    The load is split into four commits and the second fails after writing
    its dimensions and fact but before its commit, so readers keep seeing
    the state after the first; the rerun resumes with the first batch not
    marked done.
    """
    wh = adopt_existing(spark, base_dir, "retry")
    start = wh.head()
    changes = feed(spark, base_dir)
    try:
        wh.load(changes, commits=4, fail_after="fact", fail_in_commit=1)
    except InjectedFailure:
        pass
    wh.load(changes, commits=4)
    return wh.audit_since(start)


def reload_last_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the last accepted batch again after the incremental load: no audit rows."""
    wh = adopt_existing(spark, base_dir, "reload")
    changes = feed(spark, base_dir)
    wh.load(changes)
    before = wh.head()
    wh.load(changes, reapply_last=True)
    return wh.audit_since(before)


def middle_batch(spark: SparkSession, base_dir: str) -> int:
    """The median accepted batch id: the default point in time for as-of rebuilds."""
    ids = B.accepted_batch_ids(B.validate_batches(feed(spark, base_dir)))
    row = ids.agg(F.percentile_approx("batch_id", 0.5).alias("m")).collect()[0]
    return -1 if row["m"] is None else int(row["m"])


def fact_as_of_batch(spark: SparkSession, base_dir: str, as_of_batch: int | None = None) -> DataFrame:
    """The order fact as it stood after ``as_of_batch`` (default: the middle batch)."""
    if as_of_batch is None:
        as_of_batch = middle_batch(spark, base_dir)
    wh = adopt_existing(spark, base_dir, "as-of")
    wh.load(feed(spark, base_dir), upto_batch=as_of_batch)
    return fact_columns(wh.table("fact"))
