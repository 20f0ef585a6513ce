"""The change audit: one row per inserted or overwritten warehouse row.

A row names the table, the change label, the surrogate key (NULL for
facts) and the business key wrapped in one XML element. Sequence numbers
continue from the log's largest and grow with the batch, so the log sorts
in load order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import payload_tag, payload_value, wall_clock, xml_payload
from starload.operators.keys import rank_rows

# Order of the load steps inside one batch.
STEP_ORDER = {model.CUSTOMER_TABLE: 1, model.DATE_TABLE: 2, model.PRODUCT_TABLE: 3,
              model.FACT_TABLE: 4}


def stamp_audit(changes: DataFrame, seq_base: int, load_time: dt.datetime,
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Give change rows their sequence numbers and the load time.

    ``changes`` has batch_id, change_type, table_name, row_key, row_data and
    optionally ``_order`` (the order number for facts). Numbers follow
    (batch, load step, key), starting after ``seq_base``. Returns the rows, still
    with their ``batch_id``, and the largest number given.
    """
    if "_order" not in changes.columns:
        changes = changes.withColumn("_order", F.lit(None).cast("bigint"))
    step = F.coalesce(*[F.when(F.col("table_name") == t, F.lit(s)) for t, s in STEP_ORDER.items()],
                      F.lit(9))
    # The payload of an order is written after the rows were moved: it only repeats the order number.
    ordered = changes.withColumn("_step", step).withColumn("row_data", F.when(F.col("_order").isNull(), F.col("row_data")))
    order = [F.col("batch_id").asc_nulls_first(), F.col("_step").asc(),
             F.coalesce(F.col("row_key"), F.col("_order")).asc_nulls_first()]
    keyed, added = rank_rows(ordered, order, "audit_seq", seq_base, partitions)
    stamped = keyed.select(
        "audit_seq",
        wall_clock(load_time).alias("audit_time"),
        "change_type", "table_name", "row_key",
        F.coalesce("row_data", xml_payload(model.ORDER_TAG, "_order")).alias("row_data"), "batch_id")
    return stamped, seq_base + added


def changes_by_batch(stamped: DataFrame, applied: DataFrame) -> DataFrame:
    """Rows applied, inserts and overwrites for each batch of ``applied`` and each warehouse table."""
    rows = applied.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_applied"))
    each = rows.withColumn("table_name", F.explode(F.lit(list(STEP_ORDER))))
    counts = stamped.groupBy("batch_id", "table_name").agg(
        F.count_if(F.col("change_type") == model.TYPE2_LABEL).alias("inserts"),
        F.count_if(F.col("change_type") == model.TYPE1_LABEL).alias("overwrites"))
    return each.join(counts, ["batch_id", "table_name"], "left").select(
        "batch_id", "table_name", "rows_applied",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserts", "overwrites")])


def parse_payloads(audit: DataFrame) -> DataFrame:
    """Element name and business key text of each audit payload."""
    tag = payload_tag("row_data")
    return audit.select(
        "audit_seq", tag.alias("tag"), payload_value("row_data").alias("business_key"),
        tag.isNotNull().alias("well_formed"))


def audit_summary(audit: DataFrame) -> DataFrame:
    """Audit entries per table, change type and audit day."""
    return (audit.groupBy("table_name", "change_type", F.to_date("audit_time").alias("audit_date"))
            .agg(F.count(F.lit(1)).alias("changes")))


def order_change_history(audit: DataFrame) -> DataFrame:
    """Inserts, overwrites and first/last time of each order in the audit."""
    pattern = rf"^<{model.ORDER_TAG}>(-?[0-9]+)</{model.ORDER_TAG}>\z"
    facts = audit.filter((F.col("table_name") == model.FACT_TABLE)
                         & F.col("row_data").rlike(pattern))
    number = F.regexp_extract("row_data", pattern, 1).try_cast("bigint")
    return (facts.withColumn("order_number", number)
            .filter(F.col("order_number").isNotNull())
            .groupBy("order_number")
            .agg(F.count_if(F.col("change_type") == model.TYPE2_LABEL).alias("inserts"),
                 F.count_if(F.col("change_type") == model.TYPE1_LABEL).alias("overwrites"),
                 F.min("audit_time").alias("first_time"), F.max("audit_time").alias("last_time")))


def change_counts(audit: DataFrame) -> DataFrame:
    """Audit entries per table and change type."""
    return audit.groupBy("table_name", "change_type").agg(F.count(F.lit(1)).alias("changes"))
