"""Jobs that stage landing text lines into typed change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.jobs.common import adopt_existing, fact_columns, feed
from starload.operators import staging as S
from starload.plans.landing_files import load_files
from starload.session import scratch_path
from starload.sources import tables


def _parsed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = tables.raw_change_lines(spark, base_dir)
    return raw, S.parse_lines(S.distinct_lines(raw))


def stage_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed change rows from the landing lines, minute-rounded, without quarantined lines.

    Writes the staged rows and the quarantine (with reasons) side by side and
    returns the staged rows as written.
    """
    _, parsed = _parsed(spark, base_dir)
    root = scratch_path(spark, "staging")
    S.staged_rows(parsed).write.parquet(f"{root}/staged")
    S.quarantined_rows(parsed).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/staged")


def quarantine_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing lines that staging rejects, with every reason that applies."""
    _, parsed = _parsed(spark, base_dir)
    return S.quarantined_rows(parsed)


def raw_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines received, distinct, deliveries, staged and quarantined per landing file."""
    raw, parsed = _parsed(spark, base_dir)
    return S.file_summary(raw, parsed)


def load_landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact after the landing files were loaded into the existing warehouse, one batch per file.

    Writes the staged rows and the quarantine side by side first.
    """
    staged = stage_raw_lines(spark, base_dir)
    loaded = adopt_existing(spark, base_dir, "landing-files")
    load_files(loaded, tables.raw_change_lines(spark, base_dir), staged)
    return fact_columns(loaded.table("fact"))


def clear_applied_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """What staging still holds after a load of everything in it: the rows of rejected batches."""
    loaded = adopt_existing(spark, base_dir, "staged")
    loaded.stage(feed(spark, base_dir))
    loaded.load_staged()
    return loaded.staging()
