"""Dimension versions that lack one of the columns that tell versions apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import null_safe_key_match


def incomplete_versions(dim: DataFrame, spec: model.DimensionSpec, fact: DataFrame) -> DataFrame:
    """``dimension``, ``old_key``, ``candidates``, ``new_key`` and ``orders`` for every incomplete version.

    An address or price that arrives late adds a complete version and leaves the incomplete one behind. Candidates are the
    complete versions of the same business key that agree in every column that the incomplete one has; a version
    stored twice counts once. ``new_key`` is the candidate's smallest key if there is exactly one, else NULL.

    Each complete version is listed once for every set of columns that may be missing, so that one
    equality join finds all candidates and their number never multiplies rows.
    """
    details = [c for c in spec.version_key if c != spec.business_key]
    missing = reduce(lambda x, y: x | y, [F.col(c).isNull() for c in details])
    known = dim.filter((F.col(spec.key) != model.UNKNOWN_KEY) & F.col(spec.business_key).isNotNull())
    complete = known.filter(~missing).groupBy(*spec.version_key).agg(F.min(spec.key).alias("new_key"))
    without = F.explode(F.sequence(F.lit(1), F.lit(2 ** len(details) - 1))).alias("without")
    listed = complete.select("*", without).select(
        F.col(spec.business_key).alias("_id"), "new_key",
        *[F.when(F.col("without").bitwiseAND(2 ** i) == 0, F.col(c)).alias(f"_{c}") for i, c in enumerate(details)])
    places = ["_id", *[f"_{c}" for c in details]]
    found = listed.groupBy(*places).agg(F.count("*").alias("candidates"), F.min("new_key").alias("new_key"))
    uses = fact.groupBy(F.col(spec.key).alias("old_key")).agg(F.count("*").alias("orders"))
    rows = known.filter(missing).select(F.col(spec.key).alias("old_key"), spec.business_key, *details)
    same = null_safe_key_match([rows[c] for c in [spec.business_key, *details]], [found[c] for c in places])
    return rows.join(found, same, "left").join(uses, "old_key", "left").select(
        F.lit(spec.name).alias("dimension"), "old_key", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("new_key")).alias("new_key"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
