"""Hot keys are split; plans stay on the JVM and read only what they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from starload import model
from starload.jobs import feed as feed_jobs
from starload.jobs import merges
from starload.operators import batches as B
from starload.operators import checks as C
from starload.operators import facts as FT
from starload.operators import history as H
from starload.sources import tables

PYTHON_OR_PAIRS = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                   "CartesianProduct"]


def test_hot_keys_are_split_in_key_lookups_and_foreign_key_checks(spark):
    """A third of the orders come from one customer; the other customers have a few each."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    customer = F.when(F.col("id") % 3 == 0, 1).otherwise(2 + F.col("id") % 5000)
    orders = spark.range(0, 60_000, 1, 8).select(
        F.col("id").alias("order_number"), customer.cast("int").alias("customer_id"),
        F.lit("1 Main St").alias("customer_address_line1"), F.lit("10001").alias("customer_postal_code"),
        F.lit(None).cast("int").alias("product_id"), F.lit(None).cast("decimal(19,4)").alias("product_price"),
        F.lit(None).cast("timestamp_ntz").alias("staged_time"), F.lit(None).cast("date").alias("order_date"),
        F.lit(1).cast("decimal(19,4)").alias("order_amount"))
    customers = spark.range(1, 5002).select(
        F.col("id").alias("customer_key"), F.col("id").cast("int").alias("customer_id"),
        F.lit("1 Main St").alias("address_line1"), F.lit("10001").alias("postal_code"))
    dates = spark.createDataFrame([], model.DIM_DATE)
    products = spark.createDataFrame([], model.DIM_PRODUCT)
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        resolved = FT.resolve_keys(orders, customers, dates, products)
        assert resolved.filter("customer_key = 1").count() == 20_000
        resolved.collect()
        assert "skew=true" in executed(resolved)
        facts = orders.select("order_number", F.col("customer_id").cast("long").alias("customer_key"),
                              F.lit(None).cast("long").alias("date_key"), F.lit(None).cast("long").alias("product_key"))
        orphans = C.check_fact_foreign_keys(facts, customers.filter("customer_key > 1"), dates, products)
        assert len([r for r in orphans.collect() if r.dimension == "customer"]) == 20_000
        assert "skew=true" in executed(orphans)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark, tiny_dir):
    validation = executed(feed_jobs.validate_change_batches(spark, tiny_dir))
    assert "product_price" not in validation.split("ReadSchema")[1].split("\n")[0]
    nulls = executed(feed_jobs.check_change_not_null(spark, tiny_dir))
    assert "IsNull(order_number)" in nulls


def test_previews_of_merges_leave_nothing_cached(spark, tiny_dir):
    spark.catalog.clearCache()
    for job in (merges.classify_customer_changes, merges.fill_late_attributes, merges.resolve_fact_keys):
        assert job(spark, tiny_dir).count() > 0
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_rows_of_accepted_batches_are_not_shuffled(spark, tiny_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of batches came from a large feed
    try:
        accepted = B.accepted_feed(tables.order_changes(spark, tiny_dir))
        assert accepted.count() > 0 and "Exchange hashpartitioning" not in executed(accepted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_backlog_works_out_order_states_once(spark):
    states = spark.createDataFrame([(1, None, None, 0, 1, None, 1, None), (1, 3, None, 5, 1, None, 1, None)], (
        "order_number long, from_batch long, to_batch long, customer_key long, date_key long, datetime_utc timestamp_ntz, "
        "product_key long, amount decimal(19, 4)"))
    backlog = H.backlog_by_batch(states, spark.createDataFrame([(2,), (3,)], "batch_id long"))
    assert "order_number" not in executed(backlog)
    assert [(r.batch_id, r.parked_orders, r.repaired) for r in backlog.orderBy("batch_id").collect()] == [(2, 1, 0), (3, 0, 1)]


def test_net_changes_carry_only_the_columns_asked_for(spark, tiny_dir):
    net = B.net_change_set(tables.order_changes(spark, tiny_dir), FT.ORDER_COLUMNS)
    assert net.columns == ["batch_id", *FT.ORDER_COLUMNS] and "product_description" not in executed(net)
