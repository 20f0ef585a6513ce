"""Integrity checks over the warehouse and the change feed.

Parquet enforces no constraints, so every rule the warehouse relies on
(unique keys, foreign keys, required values, widths and ranges, clean
unknown members, a complete audit) is a distributed query that returns the
violating rows. An empty result means the rule holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import (
    date_parts, differs, money_out_of_range, raw_time_out_of_range, too_wide)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that are NULL or on two or more rows, with their count."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col(column).isNull() | (F.col("occurrences") > 1)))


def check_fact_primary_key(fact: DataFrame) -> DataFrame:
    """Order numbers that are NULL or on two or more fact rows."""
    return repeated_values(fact, "order_number")


def check_dim_primary_keys(customer: DataFrame, product: DataFrame, date: DataFrame) -> DataFrame:
    """Surrogate keys that are NULL or repeated, per dimension table."""
    parts = []
    for name, df, key in [("dw_customer", customer, "customer_key"),
                          ("dw_product", product, "product_key"),
                          ("dw_date", date, "date_key")]:
        parts.append(repeated_values(df.select(F.col(key).alias("key")), "key")
                     .select(F.lit(name).alias("table_name"), "key", "occurrences"))
    return _union(parts)


def check_version_keys(dim: DataFrame, version_key: list[str], key: str) -> DataFrame:
    """Version keys (NULL equal to NULL) stored on two or more rows, with their keys.

    Groups are counted first with a partial aggregation; only the repeated
    groups collect their keys, so no large group is gathered.
    """
    counts = dim.groupBy(*version_key).agg(F.count(F.lit(1)).alias("occurrences")) \
        .filter(F.col("occurrences") > 1)
    cond = reduce(lambda a, b: a & b,
                  [dim[c].eqNullSafe(counts[c]) for c in version_key])
    repeated = dim.join(counts, cond, "left_semi")
    keys = repeated.groupBy(*version_key).agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_list(key)).alias("keys"))
    return keys.select(*version_key, "occurrences", "keys")


def check_date_keys(dim_date: DataFrame) -> DataFrame:
    """Dates stored twice, and rows whose parts disagree with their date."""
    dated = dim_date.filter(F.col("date").isNotNull())
    # Distinct dates are bounded by the storable date range.
    repeated = dated.groupBy("date").count().filter(F.col("count") > 1).select("date")
    rep = dated.join(F.broadcast(repeated), "date", "left_semi") \
        .select("date_key", "date", F.lit("repeated_date").alias("rule"))
    parts = date_parts("date")
    wrong = reduce(lambda a, b: a | b, [differs(F.col(c), v) for c, v in parts.items()])
    bad = dated.filter(wrong).select("date_key", "date", F.lit("wrong_parts").alias("rule"))
    return rep.unionByName(bad)


def check_fact_foreign_keys(fact: DataFrame, customer: DataFrame, date: DataFrame,
                            product: DataFrame) -> DataFrame:
    """Facts whose key has no dimension row. AQE splits hot keys in these anti joins."""
    parts = []
    for dim_name, dim, key in [("customer", customer, "customer_key"), ("date", date, "date_key"),
                               ("product", product, "product_key")]:
        known = dim.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
        orphans = fact.join(known, fact[key] == known["_k"], "left_anti")
        parts.append(orphans.select("order_number", F.lit(dim_name).alias("dimension"),
                                    F.col(key).alias("missing_key")))
    return _union(parts)


REQUIRED = {
    "dw_customer": ["customer_key"],
    "dw_product": ["product_key"],
    "dw_date": ["date_key"],
    "dw_order": ["order_number", "customer_key", "date_key", "product_key", "amount"],
    "dw_audit": ["audit_seq", "audit_time"],
}


def _count_rules(name: str, df: DataFrame, rules: list[tuple[str, str, object]]) -> DataFrame:
    """One aggregation per table: (column, rule, violating rows) for each rule."""
    aggs = [F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(rules)]
    counted = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                 F.col(f"_{i}").alias("n")) for i, (c, r, _) in enumerate(rules)]))
    return counted.select(stacked.alias("s")).select(
        F.lit(name).alias("table_name"), "s.column_name", "s.rule", "s.n")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Per required column with NULLs: the number of NULL rows."""
    parts = [_count_rules(name, tables[name], [(c, "null", F.col(c).isNull()) for c in cols])
             for name, cols in REQUIRED.items()]
    return (_union(parts).filter(F.col("n") > 0)
            .select("table_name", "column_name", F.col("n").alias("null_rows")))


def check_warehouse_domains(customer: DataFrame, product: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (table, column, rule) with violations: over-wide text, unstorable time or money."""
    cust = _count_rules("dw_customer", customer, [
        (c, "too_wide", F.coalesce(too_wide(c, w), F.lit(False)))
        for c, w in model.CUSTOMER_WIDTHS.items()])
    prod = _count_rules("dw_product", product, [
        ("description", "too_wide", F.coalesce(too_wide("description", 64), F.lit(False))),
        ("price", "out_of_range", F.coalesce(money_out_of_range("price"), F.lit(False)))])
    ts = F.col("datetime_utc")
    minute = F.extract(F.lit("SECOND"), ts) != F.lit(0)
    bad_time = (ts < F.lit(model.TIME_MIN).cast("timestamp_ntz")) | (
        ts > F.lit(model.TIME_MAX_STORED).cast("timestamp_ntz")) | minute
    fct = _count_rules("dw_order", fact, [
        ("datetime_utc", "out_of_range", F.coalesce(bad_time, F.lit(False))),
        ("amount", "out_of_range", F.coalesce(money_out_of_range("amount"), F.lit(False)))])
    return (cust.unionByName(prod).unionByName(fct).filter(F.col("n") > 0)
            .select("table_name", "column_name", "rule", F.col("n").alias("violations")))


def check_unknown_members(customer: DataFrame, product: DataFrame, date: DataFrame) -> DataFrame:
    """Per dimension: rows with key 0, and whether exactly one clean one exists."""
    parts = []
    for name, df, key in [("customer", customer, "customer_key"), ("product", product, "product_key"),
                          ("date", date, "date_key")]:
        others = [c for c in df.columns if c != key]
        clean = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in others])
        is0 = F.col(key) == F.lit(model.UNKNOWN_KEY)
        parts.append(df.agg(F.count_if(is0).alias("key0_rows"),
                            F.count_if(is0 & clean).alias("_clean"))
                     .select(F.lit(name).alias("dimension"), "key0_rows",
                             ((F.col("key0_rows") == 1) & (F.col("_clean") == 1)).alias("key0_clean")))
    return _union(parts)


def check_audit_sequence(audit: DataFrame) -> DataFrame:
    """One row per (audit row, broken rule)."""
    seq = F.col("audit_seq")
    repeated = audit.filter(seq.isNotNull()).groupBy("audit_seq").count() \
        .filter(F.col("count") > 1).select("audit_seq")
    rep = audit.join(repeated, "audit_seq", "left_semi").select("audit_seq")
    nulls = audit.filter(seq.isNull()).select("audit_seq")
    labels = F.col("change_type").isin(model.TYPE2_LABEL, model.TYPE1_LABEL)
    tables = list(model.TABLE_TAGS)
    known_table = F.col("table_name").isin(*tables)
    dim_tables = [t for t in tables if t != model.FACT_TABLE]
    bad_key = (F.col("table_name").isin(*dim_tables) & F.col("row_key").isNull()) | (
        (F.col("table_name") == model.FACT_TABLE) & F.col("row_key").isNotNull())
    good_data = F.lit(False)
    for table, tag in model.TABLE_TAGS.items():
        if tag == model.DATE_TAG:
            value = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
        else:
            value = r"(-?[0-9]+)"
        pattern = rf"^<{tag}>{value}</{tag}>\z"
        ok = (F.col("table_name") == table) & F.coalesce(F.col("row_data").rlike(pattern), F.lit(False))
        if tag == model.DATE_TAG:
            ok = ok & F.try_to_date(F.regexp_extract("row_data", pattern, 1),
                                    "yyyy-MM-dd").isNotNull()
        good_data = good_data | F.coalesce(ok, F.lit(False))
    rules = [
        ("bad_change_type", ~F.coalesce(labels, F.lit(False))),
        ("bad_table_name", ~F.coalesce(known_table, F.lit(False))),
        ("bad_row_key", F.coalesce(bad_key, F.lit(False))),
        ("bad_row_data", ~good_data),
    ]
    per_row = [audit.filter(cond).select("audit_seq", F.lit(rule).alias("rule")) for rule, cond in rules]
    return _union([rep.unionByName(nulls).select("audit_seq", F.lit("repeated_seq").alias("rule"))]
                  + per_row)


def check_audit_coverage(customer: DataFrame, product: DataFrame, date: DataFrame,
                         fact: DataFrame, audit: DataFrame) -> DataFrame:
    """Dimension rows (other than key 0) and facts without an audited insert."""
    inserts = audit.filter(F.col("change_type") == model.TYPE2_LABEL)
    parts = []
    for label, df, key in [(model.CUSTOMER_TABLE, customer, "customer_key"),
                           (model.PRODUCT_TABLE, product, "product_key"),
                           (model.DATE_TABLE, date, "date_key")]:
        seen = inserts.filter(F.col("table_name") == label).select(F.col("row_key").alias("_k"))
        rows = df.filter(F.col(key).isNull() | (F.col(key) != model.UNKNOWN_KEY))
        missing = rows.join(seen, rows[key] == seen["_k"], "left_anti")
        parts.append(missing.select(F.lit(label).alias("table_name"), F.col(key).alias("row_key"),
                                    F.lit(None).cast("bigint").alias("order_number")))
    seen_orders = inserts.filter(F.col("table_name") == model.FACT_TABLE) \
        .select(F.col("row_data").alias("_payload"))
    expected = F.concat(F.lit(f"<{model.ORDER_TAG}>"), F.col("order_number").cast("string"),
                        F.lit(f"</{model.ORDER_TAG}>"))
    facts = fact.select("order_number", expected.alias("_expected"))
    missing = facts.join(seen_orders, facts["_expected"] == seen_orders["_payload"], "left_anti")
    parts.append(missing.select(F.lit(model.FACT_TABLE).alias("table_name"),
                                F.lit(None).cast("bigint").alias("row_key"), "order_number"))
    return _union(parts)


def check_change_domains(feed: DataFrame) -> DataFrame:
    """One row per (change row, violation): over-wide text, unstorable time or money."""
    rules = [(c, "too_wide", F.coalesce(too_wide(c, w), F.lit(False)),
              F.char_length(c).cast("int")) for c, w in model.CHANGE_WIDTHS.items()]
    rules.append(("order_datetime_utc", "out_of_range",
                  F.coalesce(raw_time_out_of_range("order_datetime_utc"), F.lit(False)),
                  F.lit(None).cast("int")))
    for m in ["order_amount", "product_price"]:
        rules.append((m, "out_of_range", F.coalesce(money_out_of_range(m), F.lit(False)),
                      F.lit(None).cast("int")))
    stacked = F.explode(F.array(*[
        F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                              length.alias("value_length")))
        for c, r, cond, length in rules]))
    return (feed.select("batch_id", "order_number", stacked.alias("_v"))
            .filter(F.col("_v").isNotNull())
            .select("batch_id", "order_number", "_v.column_name", "_v.rule", "_v.value_length"))
