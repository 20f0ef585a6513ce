"""Slowly changing dimensions: collapse, classify, merge and evolve.

A dimension row is identified by its *version key* (business key plus the
Type 2 columns). An unseen version adds a row with a new surrogate key; a
known version has its Type 1 columns overwritten when they differ. Rows are
never deleted, and surrogate keys never change.

Two entry points:

* :func:`merge_dimension` applies one change set (one batch) to a dimension.
* :func:`evolve_dimension` applies many batches at once. Loading batches one
  after another leaves each version with the values of the last batch that
  carried it, so the sequential result follows from one shuffle: collapse
  per (batch, version), then walk each version's batches in order with
  ``lag`` to find overwrites. The cost does not grow with the batch count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import (
    any_differs, date_parts, fold_text, null_safe_key_match, xml_payload)
from starload.model import DimensionSpec
from starload.operators.keys import assign_keys, rank_rows


@dataclass
class DimensionChange:
    """A dimension after a change, the audit rows it owes, and the per-version plan."""

    dimension: DataFrame
    changes: DataFrame
    classified: DataFrame | None = None
    plan: DataFrame | None = None
    key_max: int | None = None


def _is_text(spec: DimensionSpec, c: str) -> bool:
    return c in spec.text_columns


def _match_value(spec: DimensionSpec, c: str, value: Column) -> Column:
    return fold_text(value) if spec.ignore_case and _is_text(spec, c) else value


def collapse(feed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per version key.

    Rows without a business key are left out of the dimension (their facts
    still load). Each Type 1 column takes its own minimum non-NULL value in
    code-point order, so the result may combine values no single row had.
    ``rows`` counts the change rows of the group. With ``ignore_case`` the
    group is the folded version key and the stored key text is the
    group's minimum.
    """
    s = spec.source
    rows = feed.filter(F.col(s[spec.business_key]).isNotNull())
    t1 = [F.min(s[c]).alias(c) for c in spec.type1]
    if not spec.ignore_case:
        keys = [F.col(s[c]).alias(c) for c in spec.version_key]
        return rows.groupBy(*keys).agg(*t1, F.count(F.lit(1)).alias("rows"))
    folded = [_match_value(spec, c, F.col(s[c])).alias(f"_fold_{c}") for c in spec.version_key]
    raw = [F.min(s[c]).alias(c) for c in spec.version_key]
    return (rows.groupBy(*folded).agg(*raw, *t1, F.count(F.lit(1)).alias("rows"))
            .drop(*[f"_fold_{c}" for c in spec.version_key]))


def _audit_rows(rows: DataFrame, spec: DimensionSpec, key: Column, action: Column,
                batch: Column) -> DataFrame:
    return rows.select(
        batch.alias("batch_id"),
        F.when(action == "insert", model.TYPE2_LABEL).otherwise(model.TYPE1_LABEL).alias("change_type"),
        F.lit(spec.table_label).alias("table_name"),
        key.cast("bigint").alias("row_key"),
        xml_payload(spec.payload_tag, F.col(spec.business_key)).alias("row_data"),
    )


def classify_dimension(dim: DataFrame, src: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Full outer join of stored rows and collapsed groups, with an action.

    ``action`` is 'insert' (unseen version), 'update' (a compared Type 1
    column differs, NULL against a value counting), 'none' (matched, equal)
    or NULL (stored row the change set does not touch). Columns: ``_key``
    and ``_s_<col>`` for the stored row, the group's own columns, ``_src``.
    """
    stored = dim.select(F.col(spec.key).alias("_key"),
                        *[F.col(c).alias(f"_s_{c}") for c in spec.version_key + spec.type1])
    incoming = src.withColumn("_src", F.lit(True))
    cond = null_safe_key_match(
        [_match_value(spec, c, stored[f"_s_{c}"]) for c in spec.version_key],
        [_match_value(spec, c, incoming[c]) for c in spec.version_key])
    j = stored.join(incoming, cond, "full_outer")
    changed = any_differs([
        (_match_value(spec, c, F.col(c)), _match_value(spec, c, F.col(f"_s_{c}")))
        for c in spec.compare_columns])
    action = (F.when(F.col("_src").isNull(), F.lit(None).cast("string"))
              .when(F.col("_key").isNull(), "insert")
              .when(changed, "update")
              .otherwise("none"))
    return j.withColumn("action", action)


def merge_dimension(dim: DataFrame, feed: DataFrame, spec: DimensionSpec,
                    batch_id: int | Column | None = None) -> DimensionChange:
    """Apply one change set to a dimension.

    Returns the whole dimension afterwards (stored rows, overwritten rows,
    new rows with keys max(key) + rank by version key, NULLs first), the
    audit rows of every insert and overwrite, and the per-group plan.
    """
    src = collapse(feed, spec)
    plan = classify_dimension(dim, src, spec).persist(StorageLevel.MEMORY_AND_DISK)
    base = plan.agg(F.max("_key")).collect()[0][0] or 0
    order = [(_match_value(spec, c, F.col(c))).asc_nulls_first() for c in spec.version_key]
    inserts = assign_keys(plan.filter(F.col("action") == "insert"), order, "_new_key", base)
    kept = plan.filter(F.col("action").isNull() | (F.col("action") != "insert")) \
        .withColumn("_new_key", F.lit(None).cast("bigint"))
    both = inserts.unionByName(kept)
    written = F.col("action").isin("insert", "update")
    out = []
    for c in spec.columns:
        if c == spec.key:
            out.append(F.coalesce(F.col("_key"), F.col("_new_key")).alias(c))
        elif c in spec.version_key:
            out.append(F.when(F.col("_key").isNull(), F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.when(written, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
    keyed = both.select(*out, "action", "rows", "_key",
                        *[F.col(f"_s_{c}").alias(f"old_{c}") for c in spec.type1],
                        *[F.col(c).alias(f"new_{c}") for c in spec.type1])
    batch = F.lit(batch_id) if not isinstance(batch_id, Column) else batch_id
    changes = _audit_rows(keyed.filter(written), spec, F.col(spec.key), F.col("action"),
                          batch.cast("bigint"))
    return DimensionChange(dimension=keyed.select(*spec.columns), changes=changes,
                           classified=keyed.filter(F.col("action").isNotNull()), plan=plan)


def fill_late_attributes(classified: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Matched stored versions whose NULL Type 1 values the change set supplies."""
    filled = F.filter(
        F.array(*[F.when(F.col(f"old_{c}").isNull() & F.col(f"new_{c}").isNotNull(), F.lit(c))
                  for c in spec.type1]),
        lambda x: x.isNotNull())
    return (classified.filter(F.col("_key").isNotNull() & (F.col("_key") != model.UNKNOWN_KEY))
            .select(F.lit(spec.name).alias("dimension"), F.col("_key").alias("row_key"),
                    filled.alias("filled"))
            .filter(F.size("filled") > 0))


def _version_rows(dim: DataFrame, feed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored rows (without ``batch_id``), and one row per batch and version that it carries (without ``_key``).

    All rows of a version lie in one partition, after a single shuffle. Before it, every task merges what it
    has of a version, so one that many orders carry sends few rows.
    """
    version_key, type1, s = list(spec.version_key), list(spec.type1), spec.source
    none, is_stored = F.lit(None).cast("bigint"), F.col("batch_id").isNull()
    stored = dim.select(*version_key, *type1, F.col(spec.key).alias("_key"), none.alias("batch_id"))
    sent = feed.filter(F.col(s[spec.business_key]).isNotNull()).select(
        *[F.col(s[c]).alias(c) for c in version_key + type1], none.alias("_key"), "batch_id")
    row = F.struct("batch_id", "_key", *type1)
    versions = stored.unionByName(sent).groupBy(*version_key).agg(
        F.collect_list(F.when(is_stored, row)).alias("_stored"), F.collect_set(F.when(~is_stored, row)).alias("_sent"))
    rows = versions.select(*version_key, F.posexplode(F.concat("_stored", "_sent")).alias("_at", "_row")).select(
        *version_key, "_at", "_row.*")
    return rows.groupBy(*version_key, "batch_id", F.when(is_stored, F.col("_at")).alias("_at")).agg(
        F.min("_key").alias("_key"), *[F.min(c).alias(c) for c in type1]).drop("_at")


def evolve_dimension(dim: DataFrame, feed: DataFrame, spec: DimensionSpec, key_base: int,
                     partitions: int | None = None) -> DimensionChange:
    """Apply many batches of the change feed to a dimension, in batch order.

    ``feed`` carries ``batch_id``; ``key_base`` is the largest stored key.
    The stored row of a version sorts before its batches; a batch inserts a
    version it is the first to carry, and overwrites it when a compared
    Type 1 value differs from the previous state (the stored row or the
    previous batch carrying the version). The dimension afterwards holds the
    values each version was last written with. A version stored more than
    once keeps all its rows, and each takes the batches on its own. Only
    exact matching is supported here.
    """
    if spec.ignore_case:
        raise ValueError("evolve_dimension compares version keys exactly")
    version_key, type1 = list(spec.version_key), list(spec.type1)
    is_stored = F.col("batch_id").isNull()
    rows = _version_rows(dim, feed, spec)
    version = Window.partitionBy(*version_key)
    copies = F.greatest(F.count("_key").over(version), F.lit(1)).cast("int")
    place = F.row_number().over(version.orderBy(F.col("_key").asc_nulls_last()))
    rows = (rows.select("*", copies.alias("_copies"), place.alias("_place"))
            .withColumn("_copy", F.explode(F.when(is_stored, F.array("_place"))
                                           .otherwise(F.sequence(F.lit(1), F.col("_copies"))))))
    w = Window.partitionBy(*version_key, "_copy").orderBy(F.col("batch_id").asc_nulls_first())
    prev_exists = F.lag(F.lit(1)).over(w).isNotNull()
    changed = any_differs([(F.col(c), F.lag(c).over(w)) for c in spec.compare_columns])
    is_written = is_stored | F.col("action").isNotNull()
    written = F.last(F.when(is_written, F.struct(*type1)), ignorenulls=True).over(w)
    chain = (
        rows.select(
            *version_key, *type1, "batch_id", "_copy",
            F.max("_key").over(w).alias("_stored_key"),
            F.first("batch_id").over(w).isNotNull().alias("_is_new"),
            F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
            F.when(is_stored, F.lit(None).cast("string"))
            .when(~prev_exists, "insert")
            .when(changed, "update").alias("action"),
        )
        .withColumn("_written", written)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # A new version is ranked as one row that holds all it needs afterwards, so its key is never joined back.
    new_versions = chain.filter("_is_new").groupBy(*version_key).agg(
        F.min("batch_id").alias("_first"), F.max_by("_written", "batch_id").alias("_written"),
        F.collect_list(F.when(F.col("action").isNotNull(), F.struct("batch_id", "action"))).alias("_actions"))
    order = [F.col("_first").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in version_key]
    added_rows, added = rank_rows(new_versions, order, "_stored_key", key_base, partitions)
    known = chain.filter(~F.col("_is_new"))
    columns = [F.col("_stored_key").alias(c) if c == spec.key else F.col("_written")[c].alias(c) if c in type1 else F.col(c)
               for c in spec.columns]
    final = known.filter("_is_last").select(*columns).unionByName(added_rows.select(*columns))
    done = [spec.business_key, "_stored_key", "batch_id", "action"]
    actions = known.filter(F.col("action").isNotNull()).select(*done).unionByName(
        added_rows.select(spec.business_key, "_stored_key", F.inline("_actions")))
    changes = _audit_rows(actions, spec, F.col("_stored_key"), F.col("action"), F.col("batch_id"))
    return DimensionChange(dimension=final, changes=changes, plan=chain, key_max=key_base + added)


def evolve_dates(dim_date: DataFrame, staged: DataFrame, key_base: int,
                 partitions: int | None = None) -> DimensionChange:
    """Add unseen order dates, keyed by (first batch carrying the date, date).

    The date dimension is insert-only. Its distinct dates are bounded by the
    storable date range (under 66,000 days), so they are broadcast.
    """
    seen = (staged.filter(F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").alias("date"))
            .agg(F.min("batch_id").alias("batch_id")))
    known = dim_date.filter(F.col("date").isNotNull()).select("date").distinct()
    new = seen.join(F.broadcast(known), "date", "left_anti")
    keyed, added = rank_rows(new, [F.col("batch_id").asc_nulls_first(), F.col("date").asc()],
                             "date_key", key_base, partitions)
    parts = date_parts("date")
    rows = keyed.select("date_key", "date", *[v.alias(k) for k, v in parts.items()], "batch_id")
    dimension = dim_date.unionByName(rows.drop("batch_id"))
    changes = rows.select(
        "batch_id", F.lit(model.TYPE2_LABEL).alias("change_type"),
        F.lit(model.DATE_TABLE).alias("table_name"), F.col("date_key").alias("row_key"),
        xml_payload(model.DATE_TAG, F.col("date")).alias("row_data"))
    return DimensionChange(dimension=dimension, changes=changes, key_max=key_base + added)


def merge_dates(dim_date: DataFrame, staged: DataFrame, batch_id: int | None = None) -> DimensionChange:
    """One change set's unseen dates, keyed by date order after the largest key."""
    base = dim_date.agg(F.max("date_key")).collect()[0][0] or 0
    one = staged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return evolve_dates(dim_date, one, base)
