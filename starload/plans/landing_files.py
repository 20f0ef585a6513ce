"""Bring landing files into a warehouse, one batch per file, with a ledger of the files.

The ledger gives every file a batch number before its load. The warehouse's commit
then marks that batch done together with its tables, so a file is loaded when, and only
when, its rows are visible. A file of a failed load keeps its number for the next
attempt, and a file that is delivered again after its load changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.operators.keys import max_value, rank_rows
from starload.plans.warehouse import LoadReport, Warehouse
from starload.session import file_state

_LEDGER = "file_name string, batch_id bigint"


def _ledger(warehouse: Warehouse) -> DataFrame:
    if file_state(warehouse.spark, f"{warehouse.root}/files")[1] is None:
        return warehouse.spark.createDataFrame([], _LEDGER)
    return warehouse.spark.read.schema(_LEDGER).parquet(f"{warehouse.root}/files/*")


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """``file_name`` and ``batch_id`` of the files whose load is committed."""
    return _ledger(warehouse).join(warehouse.done_batches(), "batch_id", "left_semi")


def load_files(warehouse: Warehouse, lines: DataFrame, staged: DataFrame, **options) -> LoadReport:
    """Load the staged rows of every file that has not been loaded, in the order of arrival, then of the name.

    ``lines`` are the landing lines and tell when each file first arrived; ``staged`` are their typed rows without
    quarantined lines. ``options`` go to :meth:`Warehouse.load`. The warehouse should take its batches from files alone,
    as the numbers follow those of earlier files.
    """
    ledger = _ledger(warehouse)
    new = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at")).join(ledger, "file_name", "left_anti")
    numbered, n = rank_rows(new, [F.col("received_at").asc(), F.col("file_name").asc()], "batch_id",
                            max_value(ledger, "batch_id"))
    if n:
        numbered.select("file_name", "batch_id").write.parquet(f"{warehouse.root}/files/{uuid.uuid4().hex[:12]}")
    return warehouse.load(staged.join(_ledger(warehouse), "file_name").select("batch_id", *model.CHANGE_COLUMNS), **options)
