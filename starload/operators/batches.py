"""Batches of the change feed: validation, acceptance, compaction and profiles.

A batch is the unit of loading. It is either applied whole or rejected whole,
and batches are applied in ascending ``batch_id``; a later batch wins over an
earlier one whatever the order times say.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import (
    money_out_of_range, raw_time_out_of_range, round_to_minute, too_wide)
from starload.operators.keys import rank_rows
from starload.session import checkpoint_root

# So many batch ids may go to every task; they take some 10 MB.
_LISTED_BATCHES = 1_000_000


def _any(cols):
    return reduce(lambda a, b: a | b, cols)


def any_text_too_wide(widths: dict[str, int] = model.CHANGE_WIDTHS):
    return F.coalesce(_any([too_wide(c, w) for c, w in widths.items()]), F.lit(False))


def validate_batches(feed: DataFrame) -> DataFrame:
    """One row per batch with its row count, rejection flags and decision.

    A single scan: rows are first counted per (batch, order number), with
    map-side partial aggregation, then the per-order counts are folded into
    per-batch flags.
    """
    per_order = (
        feed.select(
            "batch_id", "order_number",
            any_text_too_wide().alias("_wide"),
            F.coalesce(raw_time_out_of_range("order_datetime_utc"), F.lit(False)).alias("_bad_time"),
        )
        .groupBy("batch_id", "order_number")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_wide").alias("_wide"),
             F.max("_bad_time").alias("_bad_time"))
    )
    return (
        per_order.groupBy("batch_id")
        .agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.max(F.col("order_number").isNull()).alias("null_order"),
            F.max(F.col("order_number").isNotNull() & (F.col("_n") > 1)).alias("repeated_order"),
            F.max("_wide").alias("too_wide"),
            F.max("_bad_time").alias("bad_time"),
        )
        .withColumn("accepted", ~(F.col("null_order") | F.col("repeated_order")
                                  | F.col("too_wide") | F.col("bad_time")))
    )


def accepted_batch_ids(validation: DataFrame) -> DataFrame:
    """Ids of the batches a load may apply."""
    return validation.filter(F.col("accepted")).select("batch_id")


def accepted_feed(feed: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Rows of accepted batches only; a rejected batch contributes nothing.

    The batches are validated at once, and only once however often the rows are read.
    """
    checkpoint_root(feed.sparkSession)
    validation = validate_batches(feed) if validation is None else validation
    return rows_of_batches(feed, accepted_batch_ids(validation).checkpoint(eager=True))


def rows_of_batches(feed: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """Rows of the given batches, which must be cheap to read.

    Every task gets the ids, so that the rows, which are many and wide, are not shuffled to find theirs. Only a
    list too long for that leaves the choice to Spark.
    """
    if batch_ids.count() <= _LISTED_BATCHES:
        batch_ids = F.broadcast(batch_ids)
    return feed.join(batch_ids, "batch_id", "left_semi")


def stage_times(feed: DataFrame) -> DataFrame:
    """Add the stored (minute-rounded) order time and the order date."""
    return (feed.withColumn("staged_time", round_to_minute("order_datetime_utc"))
            .withColumn("order_date", F.to_date("staged_time")))


def staged_order_times(accepted: DataFrame) -> DataFrame:
    """Stored order time and order date of each timed accepted row."""
    return (stage_times(accepted.filter(F.col("order_datetime_utc").isNotNull()))
            .select("batch_id", "order_number", "staged_time", "order_date"))


def net_change_set(accepted: DataFrame, columns: list[str] = model.CHANGE_COLUMNS) -> DataFrame:
    """Each order's row from the last accepted batch that carried it, with these columns.

    ``max_by`` keeps the aggregation partial on the map side, so an order sent
    in many batches never collects its rows in one place.
    """
    cols = ["batch_id", *columns]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        accepted.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.max_by(packed, F.col("batch_id")).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def profile_batches(feed: DataFrame) -> DataFrame:
    """Size, distinct orders, missing values, time range and total per batch."""
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_number").alias("distinct_orders"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.count_if(F.col("order_datetime_utc").isNull()).alias("null_time_rows"),
        F.count_if(F.col("order_amount").isNull()).alias("null_amount_rows"),
        F.min("order_datetime_utc").alias("min_time"),
        F.max("order_datetime_utc").alias("max_time"),
        F.sum("order_amount").cast(model.MONEY_SUM).alias("total_amount"),
    )


def repeated_orders_in_batches(feed: DataFrame) -> DataFrame:
    """Order numbers sent on two or more rows of one batch, and whether those rows are equal."""
    packed = F.struct(*[F.col(c) for c in model.CHANGE_COLUMNS])
    return (
        feed.filter(F.col("order_number").isNotNull())
        .groupBy("batch_id", "order_number")
        .agg(F.count(F.lit(1)).alias("occurrences"),
             F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
        .filter(F.col("occurrences") > 1)
        .select("batch_id", "order_number", "occurrences",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def null_order_batches(feed: DataFrame) -> DataFrame:
    """Batches with rows lacking an order number, and how many."""
    return (feed.filter(F.col("order_number").isNull()).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("null_order_rows")))


# Batch ids per block in the two-level running maximum of publication times.
_LATE_BLOCK = 4096


def published_late(manifest: DataFrame) -> DataFrame:
    """Flag listed batches published after some batch with a larger id.

    A batch is late when an earlier batch id has a later ``published_at``.
    The running maximum is computed in two levels so no single task sees
    the whole manifest: within blocks of consecutive ids (one window
    partition per block), then across the per-block maxima.
    """
    block = F.floor(F.col("batch_id") / F.lit(_LATE_BLOCK)).cast("bigint")
    m = manifest.select("batch_id", "published_at").withColumn("_block", block)
    within = Window.partitionBy("_block").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = m.groupBy("_block").agg(F.max("published_at").alias("_block_max"))
    across = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per non-empty block of ids: far fewer rows than batches.
    earlier_blocks = blocks.select("_block", F.max("_block_max").over(across).alias("_before"))
    return (
        m.withColumn("_in_block", F.max("published_at").over(within))
        .join(earlier_blocks, "_block")
        .select("batch_id", F.coalesce(
            (F.greatest(F.col("_in_block"), F.col("_before")) > F.col("published_at")),
            F.lit(False)).alias("published_late"))
    )


def reconcile_manifest(manifest: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare announced batches with the rows that arrived."""
    actual = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    listed = (manifest.select("batch_id", "declared_rows", F.lit(True).alias("_listed"))
              .join(published_late(manifest), "batch_id"))
    j = listed.join(actual, "batch_id", "full_outer")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when((F.col("declared_rows") > 0) & (actual_rows == 0), "missing")
        .when((F.col("declared_rows") == 0) & (actual_rows == 0), "empty")
        .when(~F.col("declared_rows").eqNullSafe(actual_rows), "count_mismatch")
        .otherwise("ok")
    )
    return j.select("batch_id", "declared_rows", actual_rows.alias("actual_rows"),
                    status.alias("status"), "published_late")


def lateness_by_batch(accepted: DataFrame, manifest: DataFrame, late_days: int = 30) -> DataFrame:
    """How late each accepted batch's orders arrive relative to its publication.

    Rows are first counted per (batch, order date), so the join with the
    manifest sees at most one row per day per batch. An order is late when
    its stored order date lies more than ``late_days`` days before the day
    the batch was published; unlisted batches have no publication time.
    """
    per_day = (stage_times(accepted.filter(F.col("order_datetime_utc").isNotNull()))
               .groupBy("batch_id", "order_date").agg(F.count(F.lit(1)).alias("_n")))
    published = manifest.select("batch_id", "published_at")
    lag = F.datediff(F.to_date("published_at"), F.col("order_date"))
    batches = accepted.select("batch_id").distinct()
    return (batches.join(published, "batch_id", "left")
            .join(per_day, "batch_id", "left")
            .groupBy("batch_id", "published_at")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("timed_rows"),
                 F.coalesce(F.sum(F.when(lag > late_days, F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("late_rows"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def closings(appends: DataFrame) -> DataFrame:
    """The append that closed each batch: the first with a row that says so. Open batches are absent."""
    return appends.filter("closes_batch").groupBy("batch_id").agg(F.min("append_id").alias("close_append"))


def split_batch_status(appends: DataFrame) -> DataFrame:
    """Whether each batch that arrives in several appends was applied, was rejected or is still pending.

    A batch is judged on its rows up to the append that closes it; later rows are late and never count.
    ``load_order`` numbers the applied batches in the order in which they closed.
    """
    placed = appends.join(closings(appends), "batch_id", "left")
    in_time = F.col("append_id") <= F.col("close_append")
    rows = placed.groupBy("batch_id", "close_append").agg(
        F.count_distinct("append_id").alias("appends"), F.count_if(in_time).alias("in_time"), F.count_if(~in_time).alias("late_rows"))
    verdict = validate_batches(placed.filter(in_time)).select("batch_id", "accepted")
    judged = rows.join(verdict, "batch_id", "left").withColumn(
        "status", F.when(F.col("accepted"), "applied").when(F.col("close_append").isNotNull(), "rejected").otherwise("pending"))
    applied = judged.filter("accepted").select("batch_id", "close_append")
    order, _ = rank_rows(applied, [F.col("close_append").asc(), F.col("batch_id").asc()], "load_order")
    return judged.join(order.select("batch_id", "load_order"), "batch_id", "left").select(
        "batch_id", "status", "appends", F.when(F.col("accepted"), F.col("in_time")).otherwise(0).cast("bigint").alias("loaded_rows"),
        "late_rows", "load_order")
