"""Reports and integrity checks over the existing warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import warehouse
from starload.operators import audit as A
from starload.operators import checks as V
from starload.operators import reports as R


def star_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with its year, month, customer and product, by order time."""
    w = warehouse(spark, base_dir)
    return R.star_report(w["fact"], w["customer"], w["date"], w["product"])


def audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole change audit ordered by table and time."""
    return R.audit_report(warehouse(spark, base_dir)["audit"])


def monthly_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and exact total amount per calendar month; unknown dates form one group."""
    w = warehouse(spark, base_dir)
    return R.monthly_order_totals(w["fact"], w["date"])


def unknown_member_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders parked on each dimension's unknown member, with their total amount."""
    return R.unknown_member_facts(warehouse(spark, base_dir)["fact"])


def audit_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit entries per table, change type and day."""
    return A.audit_summary(warehouse(spark, base_dir)["audit"])


def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored customer version with its customer's version count and its orders."""
    w = warehouse(spark, base_dir)
    return R.customer_version_history(w["customer"], w["fact"])


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored product price with its product's version count, orders and amount."""
    w = warehouse(spark, base_dir)
    return R.product_price_history(w["product"], w["fact"])


def order_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: audited inserts and overwrites, first and last audit time."""
    return A.order_change_history(warehouse(spark, base_dir)["audit"])


def parse_audit_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element name and business key of each audit payload, and whether it is well formed."""
    return A.parse_payloads(warehouse(spark, base_dir)["audit"])


def unused_dimension_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension rows no fact references; they are kept, never deleted."""
    w = warehouse(spark, base_dir)
    return R.unused_dimension_members(w["customer"], w["date"], w["product"], w["fact"])


def check_fact_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order numbers that are NULL or repeated in the fact table."""
    return V.check_fact_primary_key(warehouse(spark, base_dir)["fact"])


def check_dim_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surrogate keys that are NULL or repeated in any dimension."""
    w = warehouse(spark, base_dir)
    return V.check_dim_primary_keys(w["customer"], w["product"], w["date"])


def check_customer_version_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer versions stored more than once, with their keys."""
    return V.check_version_keys(warehouse(spark, base_dir)["customer"],
                                ["customer_id", "address_line1", "postal_code"], "customer_key")


def check_product_version_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product versions stored more than once, with their keys."""
    return V.check_version_keys(warehouse(spark, base_dir)["product"],
                                ["product_id", "price"], "product_key")


def check_date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated dates and dates whose month, name, quarter or year disagree with the date."""
    return V.check_date_keys(warehouse(spark, base_dir)["date"])


def check_fact_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts whose customer, date or product key has no dimension row."""
    w = warehouse(spark, base_dir)
    return V.check_fact_foreign_keys(w["fact"], w["customer"], w["date"], w["product"])


def check_warehouse_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of the warehouse columns that must always hold a value."""
    w = warehouse(spark, base_dir)
    return V.check_not_null({"dw_customer": w["customer"], "dw_product": w["product"],
                             "dw_date": w["date"], "dw_order": w["fact"], "dw_audit": w["audit"]})


def check_warehouse_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of warehouse values over their widths or outside the storable ranges."""
    w = warehouse(spark, base_dir)
    return V.check_warehouse_domains(w["customer"], w["product"], w["fact"])


def check_unknown_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each dimension holds exactly one clean unknown member with key 0."""
    w = warehouse(spark, base_dir)
    return V.check_unknown_members(w["customer"], w["product"], w["date"])


def check_audit_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows with a repeated number, unknown label, misplaced key or bad payload."""
    return V.check_audit_sequence(warehouse(spark, base_dir)["audit"])


def check_audit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse rows without an insert entry in the audit."""
    w = warehouse(spark, base_dir)
    return V.check_audit_coverage(w["customer"], w["product"], w["date"], w["fact"], w["audit"])
