"""Jobs over the change feed itself: validation, compaction and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import accepted, feed, warehouse
from starload.operators import batches as B
from starload.operators import checks as V
from starload.operators import reports as R
from starload.sources import tables


def validate_change_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each batch may be loaded, with the reason when it may not."""
    return B.validate_batches(feed(spark, base_dir)).select(
        "batch_id", "row_count", "null_order", "repeated_order", "too_wide", "bad_time", "accepted")


def check_batch_order_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order numbers sent twice inside one batch, which invalidates the batch."""
    return B.repeated_orders_in_batches(feed(spark, base_dir))


def check_change_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches holding rows without an order number."""
    return B.null_order_batches(feed(spark, base_dir))


def check_change_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows with over-wide text or an unstorable time or amount."""
    return V.check_change_domains(feed(spark, base_dir))


def net_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's row from the last accepted batch carrying it."""
    return B.net_change_set(accepted(spark, base_dir))


def staged_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted order times rounded to the stored minute, with the order date."""
    return B.staged_order_times(accepted(spark, base_dir))


def profile_change_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, distinct orders, missing values, time range and total of each batch."""
    return B.profile_batches(feed(spark, base_dir))


def reconcile_batch_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced batches against arrived rows: missing, empty, unlisted, miscounted, late."""
    return B.reconcile_manifest(tables.change_batches(spark, base_dir), feed(spark, base_dir))


def resent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders sent more than once, and whether their content changed."""
    return R.resent_orders(accepted(spark, base_dir), warehouse(spark, base_dir)["fact"])


def early_arriving_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that arrived before their customer, and the batch that supplied it."""
    return R.early_arriving_orders(accepted(spark, base_dir), warehouse(spark, base_dir)["fact"])


def order_lateness_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted batch: orders with a time, those placed over 30 days before
    the batch was published, and the largest gap in days."""
    return B.lateness_by_batch(accepted(spark, base_dir), tables.change_batches(spark, base_dir))
