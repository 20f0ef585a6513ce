"""Stage landing files continuously as they arrive.

Each micro-batch parses its lines with the batch staging rules and writes
the staged rows and the quarantine under a folder of its own, followed by a
one-file marker; readers follow markers only, so a micro-batch that dies
part-way leaves nothing visible. Lines already staged or quarantined by an
earlier micro-batch (a file delivered again) are dropped, and a replayed
micro-batch whose marker exists is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starload import model
from starload.operators import staging as S

MARKER_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType(), False),
    T.StructField("attempt", T.StringType(), False),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("reasons", T.ArrayType(T.StringType()), True),
])
#: Written lines lie in this many folders by a hash of their file's name.
FILE_PARTS = 256
_PART = "file_part"


class LandingSink:
    """Staged rows and quarantine written per micro-batch below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "LandingSink":
        """A new sink; its marker folder starts with an empty marker file."""
        sink = cls(spark, root)
        spark.createDataFrame([], MARKER_SCHEMA).coalesce(1).write.parquet(f"{sink.root}/_epochs/start")
        return sink

    def _markers(self) -> list[tuple[int, str]]:
        rows = self.spark.read.schema(MARKER_SCHEMA).parquet(f"{self.root}/_epochs/*").collect()
        return sorted((int(r["epoch"]), r["attempt"]) for r in rows)

    def _paths(self, kind: str) -> list[str]:
        return [f"{self.root}/{kind}/epoch={e:012d}-{a}" for e, a in self._markers()]

    def _rows(self, kind: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, T.StructField(_PART, T.IntegerType(), True)])
        paths = self._paths(kind)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*paths).select(schema.names)

    def staged(self) -> DataFrame:
        return self._rows("staged", model.STAGED_LINES).drop(_PART)

    def quarantine(self) -> DataFrame:
        return self._rows("quarantine", QUARANTINE_SCHEMA).drop(_PART)

    def seen(self, lines: DataFrame) -> DataFrame:
        """``file_name`` and ``line_no`` already written for the files of ``lines``; reads only the folders that can hold them."""
        parts = [r[0] for r in lines.select(_file_part()).distinct().collect()]  # at most FILE_PARTS
        written = (self._rows("staged", model.STAGED_LINES).select("file_name", "line_no", _PART)
                   .unionByName(self._rows("quarantine", QUARANTINE_SCHEMA).select("file_name", "line_no", _PART)))
        return (written.filter(F.col(_PART).isin(parts)).drop(_PART)
                .join(lines.select("file_name").distinct(), "file_name", "left_semi"))

    def _write(self, rows: DataFrame, kind: str, name: str) -> None:
        """Lines of one folder are brought together, and large folders split, so that each gets few files."""
        (rows.withColumn(_PART, _file_part()).hint("rebalance", _PART)
         .write.partitionBy(_PART).parquet(f"{self.root}/{kind}/epoch={name}"))

    def write_epoch(self, lines: DataFrame, epoch_id: int) -> None:
        if any(e == epoch_id for e, _ in self._markers()):
            return
        batch = S.distinct_lines(lines)
        fresh = batch.join(self.seen(lines), ["file_name", "line_no"], "left_anti")
        parsed = S.parse_lines(fresh).persist()
        attempt = uuid.uuid4().hex[:12]
        self._write(S.staged_rows(parsed), "staged", f"{epoch_id:012d}-{attempt}")
        self._write(S.quarantined_rows(parsed), "quarantine", f"{epoch_id:012d}-{attempt}")
        parsed.unpersist()
        self.spark.createDataFrame([(epoch_id, attempt)], MARKER_SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/_epochs/{epoch_id:012d}-{attempt}")


def _file_part() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS)).cast("int").alias(_PART)


def run_landing_stream(spark: SparkSession, source: str, sink: LandingSink, checkpoint: str, *,
                       max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery | None:
    """Stage the landing files below ``source`` (folder or glob).

    By default everything available is staged and the call returns; with
    ``processing_time`` the stream keeps running and the query is returned.
    """
    reader = spark.readStream.schema(model.RAW_CHANGE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, epoch_id: sink.write_epoch(df, epoch_id))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None
