"""Loads an order system whose orders hold several products into a star with a bridge.

A fact row has one product key. Where an order has many products, the fact keeps one row for each order, and the
bridge one for each order and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import model
from starload.functions.columns import coalesce_zero_key, date_parts, round_to_minute
from starload.operators.keys import assign_keys, unknown_member

MEASURES = ["lines", "quantity", "amount"]


def load_order_system(root: str, customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Write ``customer``, ``product``, ``date``, ``order`` and ``order_product`` below the new folder ``root``.

    ``customers`` and ``products`` have columns of the dimensions and unique ids. ``orders`` has ``order_number``, ``customer_id``
    and ``ordered_at``; ``lines`` has ``order_number``, ``product_id``, ``quantity`` and ``amount``. Members get the keys
    1, 2, 3 and so on in the order of their ids or dates; whatever is NULL or finds no member gets key 0. An order without lines
    has one bridge row with product 0, lines without an order make one of an unknown customer and date.
    """
    orders = orders.withColumn("datetime_utc", round_to_minute(F.col("ordered_at").cast("timestamp_ntz")))
    orders = orders.withColumn("date", F.col("datetime_utc").cast("date"))
    dates = orders.select("date").distinct()
    dates = dates.select("date", *[part.alias(name) for name, part in date_parts("date").items()])
    stored = {name: _store_dimension(rows, schema, f"{root}/{name}") for name, rows, schema in [
        ("customer", customers, model.DIM_CUSTOMER), ("product", products, model.DIM_PRODUCT), ("date", dates, model.DIM_DATE)]}

    headers = orders.join(stored["customer"].select("customer_id", "customer_key"), "customer_id", "left")
    # Dates are bounded by the storable range.
    headers = headers.join(F.broadcast(stored["date"].select("date", "date_key")), "date", "left").select(
        "order_number", "customer_key", "date_key", "datetime_utc")
    items = lines.join(stored["product"].select("product_id", "product_key"), "product_id", "left").groupBy(
        "order_number", coalesce_zero_key("product_key").alias("product_key")).agg(
        F.count("*").alias("lines"), *[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in MEASURES[1:]])
    bridge = items.join(headers, "order_number", "full_outer").select(
        "order_number", *[coalesce_zero_key(c).alias(c) for c in ("product_key", "customer_key", "date_key")], "datetime_utc",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES])
    stored["order_product"] = _store(bridge, f"{root}/order_product")
    fact = stored["order_product"].groupBy("order_number").agg(
        *[F.first(c).alias(c) for c in ("customer_key", "date_key", "datetime_utc")], *[F.sum(c).alias(c) for c in MEASURES])
    stored["order"] = _store(fact, f"{root}/order")
    return stored


def _store_dimension(rows: DataFrame, schema: T.StructType, path: str) -> DataFrame:
    """Write members with their keys, and the unknown member. The schema begins with key and id."""
    key, member = schema.names[:2]
    keyed = assign_keys(rows.filter(F.col(member).isNotNull()), [F.col(member).asc()], key)
    unknown = unknown_member(rows.sparkSession, schema, key)
    return _store(unknown.unionByName(keyed, allowMissingColumns=True).select(*schema.names), path)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
