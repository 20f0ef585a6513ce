"""Jobs that load the change feed and the landing lines as streams."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import Run, fact_columns
from starload.operators import batches as B
from starload.plans.warehouse import Warehouse
from starload.session import scratch_path
from starload.sources import tables
from starload.streaming.changes import run_change_stream
from starload.streaming.split_batches import SplitBatches, run_split_stream
from starload.streaming.landing import LandingSink, run_landing_stream


def _stream_run(spark: SparkSession, base_dir: str) -> Run:
    root = scratch_path(spark, "stream")
    wh = Warehouse.adopt(spark, f"{root}/warehouse", tables.warehouse_paths(base_dir))
    start = wh.head()
    run_change_stream(spark, tables.table_glob(base_dir, "order_changes"), wh, f"{root}/checkpoint")
    return Run(wh, start)


def stream_change_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact after the streaming load consumed the whole change feed."""
    return fact_columns(_stream_run(spark, base_dir).warehouse.table("fact"))


def stream_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit rows the streaming load appended."""
    run = _stream_run(spark, base_dir)
    return run.warehouse.audit_since(run.start)


def resume_stream_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kill the streaming load inside a micro-batch, restart it, return the fact.

    The first micro-batch fails after writing the fact of its batches but
    before committing them; the restarted query replays that micro-batch from
    its checkpoint and the warehouse applies each batch exactly once.
    """
    root = scratch_path(spark, "resume")
    wh = Warehouse.adopt(spark, f"{root}/warehouse", tables.warehouse_paths(base_dir))
    source = tables.table_glob(base_dir, "order_changes")
    try:
        run_change_stream(spark, source, wh, f"{root}/checkpoint", fail_in_epoch=0)
    except StreamingQueryException:
        pass
    run_change_stream(spark, source, wh, f"{root}/checkpoint")
    return fact_columns(wh.table("fact"))


def stream_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing lines staged by a stream, re-delivered lines dropped."""
    root = scratch_path(spark, "landing")
    sink = LandingSink.create(spark, f"{root}/sink")
    run_landing_stream(spark, tables.table_glob(base_dir, "raw_change_lines"), sink,
                       f"{root}/checkpoint")
    return sink.staged()


def stream_split_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact after a stream of batches that arrive in several appends, each applied when it closed."""
    root = scratch_path(spark, "split")
    wh = Warehouse.adopt(spark, f"{root}/warehouse", tables.warehouse_paths(base_dir))
    store = SplitBatches.create(spark, f"{root}/batches")
    run_split_stream(spark, tables.table_glob(base_dir, "change_appends"), store, wh, f"{root}/checkpoint")
    return fact_columns(wh.table("fact"))


def split_batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each batch that arrives in several appends: applied, rejected or pending, and its late rows."""
    return B.split_batch_status(tables.read_table(spark, base_dir, "change_appends"))
