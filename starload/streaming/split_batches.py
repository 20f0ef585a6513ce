"""Load a stream whose batches arrive in several appends, each batch once it is complete.

The rows of open batches outlive the micro-batch that brought them: they are kept
below a folder until the append that closes their batch has arrived whole. The
batch is then loaded, numbered in the order in which batches close. Rows that come
after that are late; they go to a table of their own.

Every micro-batch writes a new version of that state and then a one-file marker.
Readers follow markers only, so a micro-batch that dies part-way leaves nothing
visible. When it is replayed after its marker was written, it only repeats the load, and
the warehouse skips the batches that it has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.operators.batches import closings
from starload.operators.keys import max_value, rank_rows
from starload.plans.warehouse import Warehouse

_MARKER = "version bigint, epoch bigint, attempt string, last_append bigint, closed bigint"
_CLOSED = "batch_id bigint, close_append bigint, load_id bigint"
_COLUMNS = [f.name for f in model.CHANGE_APPENDS.fields]
_READY = "load_id bigint"


class SplitBatches:
    """Open batches, closed batches and late rows of a stream, kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "SplitBatches":
        """A new store without any rows."""
        store = cls(spark, root)
        store._write(0, None, None, 0, {})
        return store

    def _markers(self) -> list[Row]:
        """One row for each micro-batch so far, the latest last."""
        return sorted(self.spark.read.schema(_MARKER).parquet(f"{self.root}/_versions/*").collect(), key=lambda r: r.version)

    def _write(self, version: int, epoch: int | None, last_append: int | None, closed: int, tables: dict[str, DataFrame]) -> Row:
        attempt = uuid.uuid4().hex[:12]
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{name}/{version:012d}-{attempt}")
        marker = Row(version=version, epoch=epoch, attempt=attempt, last_append=last_append, closed=closed)
        self.spark.createDataFrame([marker], _MARKER).coalesce(1).write.parquet(f"{self.root}/_versions/{version:012d}-{attempt}")
        return marker

    def _read(self, name: str, schema, markers: list[Row]) -> DataFrame:
        paths = [f"{self.root}/{name}/{m.version:012d}-{m.attempt}" for m in markers if m.version]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def open_rows(self) -> DataFrame:
        """Rows of batches that have not closed yet."""
        return self._read("open", model.CHANGE_APPENDS, self._markers()[-1:])

    def late_rows(self) -> DataFrame:
        """Rows that came after their batch had closed."""
        return self._read("late", model.CHANGE_APPENDS, self._markers())

    def closed_batches(self) -> DataFrame:
        """``batch_id``, the append that closed it, and ``load_id``, its number in the order of closing."""
        return self._read("closed", _CLOSED, self._markers())

    def take(self, rows: DataFrame, epoch: int | None, complete: bool = False) -> DataFrame:
        """Add the rows of a micro-batch and return those of the batches that it closes, as change rows.

        Appends arrive in ascending order. The latest may still go on in the next micro-batch, so it closes
        nothing yet unless ``complete`` says that it is whole. ``batch_id`` of the result is the number of the load.
        """
        markers = self._markers()
        known = [m for m in markers if epoch is not None and m.epoch == epoch]
        if not known:
            known = [self._add(rows, markers[-1], epoch, complete)]
        ready = self._read("ready", f"{_READY}, {', '.join(f'{n} {t.simpleString()}' for n, t in model.CHANGE_FIELDS)}", known)
        return ready.withColumnRenamed("load_id", "batch_id")

    def _add(self, rows: DataFrame, last: Row, epoch: int | None, complete: bool) -> Row:
        arrived = self.open_rows().unionByName(rows.select(*_COLUMNS)).persist()
        newest = max_value(arrived, "append_id", default=None)
        newest = max((a for a in (newest, last.last_append) if a is not None), default=None)
        whole = F.lit(True) if complete else F.col("append_id") < F.lit(newest)
        before = self.closed_batches()
        closing = closings(arrived.filter(whole)).join(before, "batch_id", "left_anti")
        numbered, n = rank_rows(closing, [F.col("close_append").asc(), F.col("batch_id").asc()], "load_id", last.closed)
        numbered = numbered.select("batch_id", "close_append", "load_id")
        placed = arrived.join(numbered.withColumn("now", F.lit(True)).unionByName(before.withColumn("now", F.lit(False))), "batch_id", "left")
        in_time = F.col("now") & (F.col("append_id") <= F.col("close_append"))
        marker = self._write(last.version + 1, epoch, newest, last.closed + n, {
            "ready": placed.filter(in_time).select("load_id", *model.CHANGE_COLUMNS),
            "late": placed.filter(F.col("now").isNotNull() & ~in_time).select(*_COLUMNS),
            "open": placed.filter(F.col("now").isNull()).select(*_COLUMNS),
            "closed": numbered})
        arrived.unpersist()
        return marker


def run_split_stream(spark: SparkSession, source: str, store: SplitBatches, warehouse: Warehouse, checkpoint: str, *,
                     max_files_per_trigger: int | None = None, fail_in_epoch: int | None = None) -> None:
    """Load what is available below ``source`` (a folder or glob) and return when done.

    The last append counts as whole then. Running again with the same ``checkpoint`` goes on where the stream stopped.
    ``fail_in_epoch`` makes that micro-batch fail in its load, after its rows were sorted out, as a killed job would.
    """
    def apply(rows: DataFrame, epoch: int) -> None:
        warehouse.load(store.take(rows, epoch), fail_after="fact" if epoch == fail_in_epoch else None)

    reader = spark.readStream.schema(model.CHANGE_APPENDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = reader.parquet(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    warehouse.load(store.take(spark.createDataFrame([], model.CHANGE_APPENDS), None, complete=True))
