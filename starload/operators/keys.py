"""Surrogate keys and unknown members.

New dimension rows get consecutive integers ranked by a total order (for
example first batch, then version key). A global ``row_number`` would pull
every row into one task, and ``monotonically_increasing_id`` is not dense,
so ranking is done in three distributed steps:

1. range-partition by the order and sort inside each partition;
2. materialise that layout (range bounds are sampled, so it must be fixed
   before it is counted) together with each row's partition and position;
3. count rows per partition — one small row per partition reaches the
   driver — and add each partition's running offset, broadcast as a table
   whose size is the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload import model
from starload.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def max_value(df: DataFrame, column: str, default: int | None = 0) -> int | None:
    """Largest value of an integer column, ``default`` for an empty table."""
    row = df.agg(F.max(column).alias("m")).collect()[0]
    return default if row["m"] is None else int(row["m"])


def assign_keys(df: DataFrame, order: list[Column], key_col: str, base: int | Column = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = base + 1, base + 2, ... following ``order``.

    ``order`` is a list of sort expressions (use ``asc_nulls_first``). Ties in
    the order get distinct keys in an unspecified order, so callers rank by a
    unique key. The result is reproducible for any input partitioning.
    """
    return rank_rows(df, order, key_col, base, partitions)[0]


def rank_rows(df: DataFrame, order: list[Column], key_col: str, base: int | Column = 0,
              partitions: int | None = None) -> tuple[DataFrame, int]:
    """:func:`assign_keys`, also returning how many rows were ranked."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["count"]) for r in laid_out.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    offset_schema = T.StructType([
        T.StructField("_pid", T.IntegerType(), False),
        T.StructField("_offset", T.LongType(), False),
    ])
    # One row per partition: bounded by the partition count, never by the data.
    offset_df = spark.createDataFrame(offsets, offset_schema)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POSITION_BITS)
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    keyed = (
        laid_out.join(F.broadcast(offset_df), "_pid")
        .withColumn(key_col, (base_col + F.col("_offset") + position + F.lit(1)).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
    return keyed, running


def unknown_member(spark, schema: T.StructType, key_col: str) -> DataFrame:
    """The one-row unknown member: key 0, every other column NULL."""
    row = [model.UNKNOWN_KEY if f.name == key_col else None for f in schema.fields]
    return spark.createDataFrame([tuple(row)], schema)


def seed_unknown_member(dim: DataFrame, key_col: str) -> DataFrame:
    """Add the unknown member unless the dimension already has key 0. Not audited."""
    member = unknown_member(dim.sparkSession, dim.schema, key_col)
    present = dim.filter(F.col(key_col) == F.lit(model.UNKNOWN_KEY)).select(key_col).distinct()
    missing = member.join(present, key_col, "left_anti")
    return dim.unionByName(missing)
