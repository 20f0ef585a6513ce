"""Readers for the change feed, the landing lines and the warehouse tables.

Every table is read with its declared schema, never an inferred one, so a
producer that changes a column type fails the read instead of silently
changing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload import model

SCHEMAS = {
    "order_changes": model.ORDER_CHANGES,
    "change_appends": model.CHANGE_APPENDS,
    "raw_change_lines": model.RAW_CHANGE_LINES,
    "change_batches": model.CHANGE_BATCHES,
    "dw_customer": model.DIM_CUSTOMER,
    "dw_product": model.DIM_PRODUCT,
    "dw_date": model.DIM_DATE,
    "dw_order": model.FACT_ORDER,
    "dw_audit": model.CHANGE_AUDIT,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly the table's file or folder.

    File streams read folders or globs, not a single file path.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named input tables below ``base_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def order_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_changes")


def raw_change_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_change_lines")


def change_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_batches")


WAREHOUSE_TABLES = {"customer": "dw_customer", "product": "dw_product", "date": "dw_date",
                    "fact": "dw_order", "audit": "dw_audit"}


def warehouse_paths(base_dir: str) -> dict[str, str]:
    """Paths of the existing warehouse tables below ``base_dir``."""
    return {role: table_path(base_dir, name) for role, name in WAREHOUSE_TABLES.items()}


def warehouse_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The existing warehouse: customer, product, date, fact and audit."""
    return {
        "customer": read_table(spark, base_dir, "dw_customer"),
        "product": read_table(spark, base_dir, "dw_product"),
        "date": read_table(spark, base_dir, "dw_date"),
        "fact": read_table(spark, base_dir, "dw_order"),
        "audit": read_table(spark, base_dir, "dw_audit"),
    }
