"""Load the change feed as a stream of batches into a warehouse.

The feed is read with Structured Streaming; each micro-batch, which may hold
several whole batches, is handed to :meth:`Warehouse.load`. All state lives
in the warehouse, not in a state store: the load validates each batch,
skips batches already marked done (a micro-batch replayed after a crash
applies nothing twice), refuses a batch older than one already applied,
applies the rest in batch order and commits them whole. The stream's own
checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starload import model
from starload.plans.warehouse import Warehouse


def read_change_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed below ``source`` (a folder or glob) as a stream, declared schema."""
    reader = spark.readStream.schema(model.ORDER_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_change_stream(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str, *,
                      max_files_per_trigger: int | None = None, fail_in_epoch: int | None = None,
                      fail_after: str = "fact",
                      processing_time: str | None = None) -> StreamingQuery | None:
    """Load the change stream below ``source`` into ``warehouse``.

    By default everything available is consumed and the call returns when
    done. With ``processing_time`` (for example ``"1 minute"``) the stream
    keeps running on that trigger and the started query is returned.
    ``fail_in_epoch`` makes that micro-batch fail after writing part of its
    output (``fail_after`` names the step), as a killed job would; running
    again with the same ``checkpoint`` resumes where the stream stopped.
    """
    state = {"armed": fail_in_epoch is not None}

    def apply(batch: DataFrame, epoch_id: int) -> None:
        inject = state["armed"] and epoch_id == fail_in_epoch
        if inject:
            state["armed"] = False
        warehouse.load(batch, fail_after=fail_after if inject else None)

    writer = (read_change_stream(spark, source, max_files_per_trigger)
              .writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None
