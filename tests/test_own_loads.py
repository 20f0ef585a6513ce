"""Every job that reads a loaded warehouse loads it itself."""

from __future__ import annotations

import tempfile

import pytest

from feeds import feed, golden_rows
from starload.jobs import loads, streams
from starload.plans.warehouse import Warehouse
from starload.sources import tables


@pytest.fixture(scope="module")
def small_dir(spark):
    """An empty warehouse and a change feed of seven rows."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty = Warehouse.create(spark, f"{root}/empty")
    for role, path in tables.warehouse_paths(root).items():
        empty.table(role).write.parquet(path)
    feed(spark, golden_rows()).write.parquet(tables.table_path(root, "order_changes"))
    return root


@pytest.mark.parametrize("job", [loads.load_warehouse_fact, loads.incremental_load_fact, streams.stream_change_batches])
def test_a_job_reads_no_files_of_an_earlier_job(spark, small_dir, job):
    first, second = job(spark, small_dir), job(spark, small_dir)
    assert first.inputFiles() and not set(first.inputFiles()) & set(second.inputFiles())
    assert first.count() == 5 and sorted(first.collect()) == sorted(second.collect())
