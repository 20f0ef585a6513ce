"""Order facts: key resolution, upserts, late-arriving dimensions.

A fact row is one order, keyed by order number, holding the latest state
only. Its foreign keys are never NULL: a missing customer, date or product
points at the dimension's unknown member (key 0) until a re-sent order
brings the data, which moves the fact to the real member.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import (
    any_differs, coalesce_zero_key, coalesce_zero_money, null_safe_key_match, xml_payload)

FACT_VALUES = ["customer_key", "date_key", "datetime_utc", "product_key", "amount"]
# What a fact takes from a change row: its own values and the version keys of its customer and product.
ORDER_COLUMNS = ["order_number", "order_datetime_utc", "order_amount", "customer_id", "customer_address_line1",
                 "customer_postal_code", "product_id", "product_price"]


def _lookup_member(rows: DataFrame, dim: DataFrame, row_keys: list[str], dim_keys: list[str],
                   key: str) -> DataFrame:
    """Add ``key``: the dimension key whose version key equals the row's.

    Rows without a business key (the first of ``row_keys``) skip the join and
    get key 0; they would otherwise all meet in one shuffle partition. A version
    stored more than once gives its smallest key. Keys with many rows are left to
    Spark's adaptive execution, which splits them.
    """
    renamed = dim.filter(F.col(dim_keys[0]).isNotNull()).groupBy(
        *[F.col(c).alias(f"_d_{c}") for c in dim_keys]).agg(F.min(key).alias(key))
    with_id = rows.filter(F.col(row_keys[0]).isNotNull())
    without = rows.filter(F.col(row_keys[0]).isNull()).withColumn(
        key, F.lit(model.UNKNOWN_KEY).cast("bigint"))
    same = null_safe_key_match([with_id[c] for c in row_keys], [renamed[f"_d_{c}"] for c in dim_keys])
    joined = with_id.join(renamed, same, "left").drop(
        *[f"_d_{c}" for c in dim_keys]).withColumn(key, coalesce_zero_key(key))
    return joined.unionByName(without)


def date_keys(dim_date: DataFrame) -> DataFrame:
    """date -> key; a date stored twice resolves to its smallest key.

    Bounded by the storable date range, so callers may broadcast it.
    """
    return (dim_date.filter(F.col("date").isNotNull()).groupBy("date")
            .agg(F.min("date_key").alias("_date_key")))


def resolve_keys(staged: DataFrame, customers: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys, defaulting to the unknown member.

    ``staged`` carries the change columns plus ``staged_time``, whose date is
    looked up last, so that no shuffle carries it. The result keeps ``batch_id`` (when present) and
    ``order_number`` and adds the five fact values.
    """
    keep = [c for c in ["batch_id"] if c in staged.columns] + [
        "order_number", "customer_id", "customer_address_line1", "customer_postal_code",
        "product_id", "product_price", "staged_time", "order_amount"]
    rows = staged.select(*keep)
    rows = _lookup_member(rows, customers,
                          ["customer_id", "customer_address_line1", "customer_postal_code"],
                          ["customer_id", "address_line1", "postal_code"],
                          "customer_key")
    rows = _lookup_member(rows, products, ["product_id", "product_price"],
                          ["product_id", "price"], "product_key")
    rows = rows.join(F.broadcast(date_keys(dates)),
                     F.to_date("staged_time") == F.col("date"), "left").drop("date")
    lead = [c for c in ["batch_id"] if c in staged.columns]
    return rows.select(
        *lead, "order_number", "customer_key",
        F.when(F.col("staged_time").isNull(), F.lit(model.UNKNOWN_KEY).cast("bigint"))
        .otherwise(coalesce_zero_key("_date_key")).alias("date_key"),
        F.col("staged_time").alias("datetime_utc"), "product_key",
        coalesce_zero_money("order_amount").alias("amount"))


@dataclass
class FactChange:
    fact: DataFrame
    changes: DataFrame
    plan: DataFrame | None = None


def _fact_audit(rows: DataFrame) -> DataFrame:
    return rows.select(
        "batch_id",
        F.when(F.col("action") == "insert", model.TYPE2_LABEL)
        .otherwise(model.TYPE1_LABEL).alias("change_type"),
        F.lit(model.FACT_TABLE).alias("table_name"),
        F.lit(None).cast("bigint").alias("row_key"),
        xml_payload(model.ORDER_TAG, F.col("order_number")).alias("row_data"),
        F.col("order_number").alias("_order"),
    )


def classify_fact(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per resolved order: 'insert', 'update' or 'none' against the fact."""
    stored = fact.select("order_number", *[F.col(c).alias(f"_s_{c}") for c in FACT_VALUES],
                         F.lit(True).alias("_stored"))
    j = resolved.join(stored, "order_number", "left")
    changed = any_differs([(F.col(c), F.col(f"_s_{c}")) for c in FACT_VALUES])
    return j.withColumn("action", F.when(F.col("_stored").isNull(), "insert")
                        .when(changed, "update").otherwise("none"))


def order_chain(fact: DataFrame, resolved: DataFrame, range_width: int | None = None) -> DataFrame:
    """Every stored and arriving row of each order in batch order, with what it does.

    The stored row of an order sorts before its arrivals; an arrival
    inserts an order it is the first to carry, updates it when any value
    differs from the previous state, and does nothing otherwise. One shuffle
    serves the whole computation: on the order number or, with
    ``range_width``, on the range of that many order numbers.
    """
    stored = fact.select(*model.FACT_COLUMNS, F.lit(None).cast("bigint").alias("batch_id"))
    rows = stored.unionByName(resolved.select(*model.FACT_COLUMNS, "batch_id"))
    keys = ["order_number"]
    if range_width:
        rows = rows.withColumn("range", order_range(range_width)).repartition("range")
        keys = ["range", "order_number"]
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").asc_nulls_first())
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    changed = any_differs([(F.col(c), F.lag(c).over(w)) for c in FACT_VALUES])
    return rows.select(
        "*", F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
        F.when(F.col("batch_id").isNull(), F.lit(None).cast("string"))
        .when(~prev_exists, "insert").when(changed, "update").alias("action"))


def order_range(width: int) -> Column:
    """Number of the range of ``width`` neighbouring order numbers that an order belongs to."""
    return F.expr(f"(order_number - pmod(order_number, {width}L)) div {width}L")


def evolve_fact(fact: DataFrame, resolved: DataFrame, range_width: int | None = None) -> FactChange:
    """Apply resolved rows of many batches to the fact table, in batch order.

    Each order ends with its last arrival. With ``range_width`` the fact also has
    the column ``range``, and all orders of a range lie in one partition.
    """
    chain = order_chain(fact, resolved, range_width).persist(StorageLevel.MEMORY_AND_DISK)
    final = chain.filter(F.col("_is_last")).select(
        *model.FACT_COLUMNS, F.lit(None).cast("binary").alias("partition_info"),
        *(["range"] if range_width else []))
    changes = _fact_audit(chain.filter(F.col("action").isin("insert", "update")))
    return FactChange(fact=final, changes=changes, plan=chain)


def upsert_fact(fact: DataFrame, resolved: DataFrame) -> FactChange:
    """Apply one batch of resolved orders (unique order numbers) to the fact."""
    one = resolved.withColumn("batch_id", F.lit(0).cast("bigint")) \
        if "batch_id" not in resolved.columns else resolved
    return evolve_fact(fact, one)


def early_arriving(resolved: DataFrame) -> DataFrame:
    """Orders pointing at an unknown member on any of their three keys."""
    u = model.UNKNOWN_KEY
    return (resolved.filter((F.col("customer_key") == u) | (F.col("date_key") == u)
                            | (F.col("product_key") == u))
            .select("order_number",
                    (F.col("customer_key") == u).alias("unknown_customer"),
                    (F.col("date_key") == u).alias("unknown_date"),
                    (F.col("product_key") == u).alias("unknown_product")))


def repaired_facts(fact: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stored facts on key 0 that the change set moves to a real member."""
    u = model.UNKNOWN_KEY
    stored = fact.select("order_number", *[F.col(c).alias(f"_s_{c}")
                                            for c in ["customer_key", "date_key", "product_key"]])
    j = resolved.join(stored, "order_number")
    dims = [("customer", "customer_key"), ("date", "date_key"), ("product", "product_key")]
    stacked = F.explode(F.array(*[
        F.when((F.col(f"_s_{c}") == u) & (F.col(c) != u),
               F.struct(F.lit(d).alias("dimension"), F.col(c).alias("new_key")))
        for d, c in dims]))
    return (j.select("order_number", stacked.alias("_r")).filter(F.col("_r").isNotNull())
            .select("order_number", "_r.dimension", "_r.new_key"))
