"""Staging of landing text lines into typed change rows, with a quarantine.

Landing files are CSV-like text: every field arrives as a string, times month
first (``MM-dd-yyyy HH:mm:ss``), money as plain decimal text. A line is
identified by (file_name, line_no); a file delivered twice repeats every
line, and those copies count once. A line that cannot be stored whole is
quarantined with every reason that applies, never half-loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload import model
from starload.functions.columns import round_to_minute

ID_COLUMNS = ["customer_id", "order_number", "product_id"]
MONEY_COLUMNS = ["order_amount", "product_price"]
TIME_COLUMN = "order_datetime_utc"
TEXT_WIDTHS = model.CHANGE_WIDTHS

INTEGER_TEXT = r"^-?[0-9]+\z"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,4})?\z"
TIME_TEXT = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# Order in which quarantine reasons are listed.
REASONS = ["missing_order", "bad_number", "bad_time", "too_wide", "repeated_order"]


def _blank_to_null(c: str) -> Column:
    """Text stays as given, except an empty or all-blank value is missing."""
    return F.when(F.col(c).rlike(r"^ *\z"), F.lit(None)).otherwise(F.col(c))


def _trimmed(c: str) -> Column:
    t = F.regexp_replace(F.col(c), r"^ +| +\z", "")
    return F.when(t == "", F.lit(None)).otherwise(t)


def _parse_time(t: Column) -> tuple[Column, Column]:
    """(parsed timestamp_ntz or NULL, bad flag) for trimmed time text.

    The text must be ``MM-dd-yyyy HH:mm:ss``, a real calendar date and clock
    time, between 1900-01-01 00:00:00 and 2079-06-06 23:59:29.
    """
    shaped = t.rlike(TIME_TEXT)
    month, day, year, hour, minute, second = (
        F.regexp_extract(t, TIME_TEXT, i).cast("int") for i in range(1, 7))
    iso = F.concat_ws("-", F.regexp_extract(t, TIME_TEXT, 3), F.regexp_extract(t, TIME_TEXT, 1),
                      F.regexp_extract(t, TIME_TEXT, 2))
    real_date = F.try_to_date(iso, "yyyy-MM-dd").isNotNull()
    clock = (hour < 24) & (minute < 60) & (second < 60)
    valid = shaped & real_date & clock
    ts = F.when(valid, F.make_timestamp_ntz(year, month, day, hour, minute, second))
    in_range = (ts >= F.lit(model.TIME_MIN).cast("timestamp_ntz")) & (
        ts <= F.lit("2079-06-06 23:59:29").cast("timestamp_ntz"))
    parsed = F.when(valid & in_range, ts)
    bad = t.isNotNull() & parsed.isNull()
    return parsed, bad


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): re-delivered copies count once."""
    return raw.dropDuplicates(["file_name", "line_no"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed values plus one boolean per quarantine reason, for distinct lines.

    Parsing runs in three projections (trim, convert, flag) so each text
    value is trimmed once and the generated code stays small. The repeated
    order test is a window over (file, order number): one shuffle of the
    parsed lines, and filters on the flags stay above it.
    """
    numeric = ID_COLUMNS + MONEY_COLUMNS + [TIME_COLUMN]
    trimmed = lines.select(
        "file_name", "line_no", "received_at",
        *[_trimmed(c).alias(f"_t_{c}") for c in numeric],
        *[_blank_to_null(c).alias(c) for c in TEXT_WIDTHS])
    converted = trimmed.select(
        "*",
        *[F.when(F.col(f"_t_{c}").rlike(INTEGER_TEXT), F.col(f"_t_{c}").try_cast("bigint")).alias(c)
          for c in ID_COLUMNS],
        *[F.when(F.col(f"_t_{c}").rlike(MONEY_TEXT), F.col(f"_t_{c}").try_cast(model.MONEY)).alias(c)
          for c in MONEY_COLUMNS],
        _parse_time(F.col(f"_t_{TIME_COLUMN}"))[0].alias("_time"))
    bad_number = [F.col(f"_t_{c}").isNotNull() & F.col(c).isNull() for c in ID_COLUMNS + MONEY_COLUMNS]
    wide = [F.coalesce(F.char_length(c) > w, F.lit(False)) for c, w in TEXT_WIDTHS.items()]
    out = converted.select(
        "file_name", "line_no", *TEXT_WIDTHS, *ID_COLUMNS, *MONEY_COLUMNS,
        round_to_minute("_time").alias(TIME_COLUMN), "received_at",
        F.col("_t_order_number").isNull().alias("_missing_order"),
        reduce(lambda a, b: a | b, bad_number).alias("_bad_number"),
        (F.col(f"_t_{TIME_COLUMN}").isNotNull() & F.col("_time").isNull()).alias("_bad_time"),
        reduce(lambda a, b: a | b, wide).alias("_too_wide"),
    )
    # Another line of the same file with the same parsed order number. Lines
    # without one are spread by line number, so they never form one group.
    same_order = Window.partitionBy(
        "file_name", "order_number",
        F.when(F.col("order_number").isNull(), F.col("line_no")))
    return out.withColumn(
        "_repeated_order",
        F.col("order_number").isNotNull() & (F.count(F.lit(1)).over(same_order) > 1))


def _reasons(parsed: DataFrame) -> Column:
    return F.filter(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in REASONS]),
                    lambda x: x.isNotNull())


def staged_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines that break no rule, as typed change rows."""
    ok = ~reduce(lambda a, b: a | b, [F.col(f"_{r}") for r in REASONS])
    return parsed.filter(ok).select(*[f.name for f in model.STAGED_LINES.fields])


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines that break a rule, with every reason in a fixed order."""
    return (parsed.select("file_name", "line_no", _reasons(parsed).alias("reasons"))
            .filter(F.size("reasons") > 0))


def file_summary(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Rows, distinct lines, deliveries and staged/quarantined lines per file."""
    per_line = raw.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    received = per_line.groupBy("file_name").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.max("_copies").cast("bigint").alias("deliveries"))
    quarantined = reduce(lambda a, b: a | b, [F.col(f"_{r}") for r in REASONS])
    outcome = parsed.groupBy("file_name").agg(
        F.count_if(~quarantined).alias("staged_lines"),
        F.count_if(quarantined).alias("quarantined_lines"))
    return received.join(outcome, "file_name", "left").select(
        "file_name", "rows", "distinct_lines", "deliveries",
        F.coalesce("staged_lines", F.lit(0)).cast("bigint").alias("staged_lines"),
        F.coalesce("quarantined_lines", F.lit(0)).cast("bigint").alias("quarantined_lines"))
