"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload import model


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_minute(ts: str | Column) -> Column:
    """Round a timestamp_ntz to the whole minute as the warehouse stores it.

    Seconds of 29.999 or more (fraction included) round up, anything less
    rounds down: shift by 30.001 s, then drop the seconds of the result.
    The type stays timestamp_ntz, independent of the session time zone.
    """
    shifted = col(ts) + F.expr("INTERVAL '30.001' SECOND")
    seconds = F.extract(F.lit("SECOND"), shifted)
    return shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def month_name(d: str | Column) -> Column:
    """English full month name (January ... December)."""
    return F.date_format(col(d), "MMMM")


def date_parts(d: str | Column) -> dict[str, Column]:
    """Month, month name, quarter and year derived from a date."""
    d = col(d)
    return {
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
    }


def differs(a: Column, b: Column) -> Column:
    """True when the values differ, a NULL against a value counting as a difference."""
    return ~a.eqNullSafe(b)


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda x, y: x | y, [differs(a, b) for a, b in pairs], F.lit(False))


def null_safe_key_match(left: list[Column], right: list[Column]) -> Column:
    """Join condition on a version key where NULL equals NULL."""
    return reduce(lambda x, y: x & y, [a.eqNullSafe(b) for a, b in zip(left, right)])


def fold_text(c: str | Column) -> Column:
    """Text folded for case- and trailing-blank-insensitive comparison."""
    return F.lower(F.rtrim(col(c)))


def xml_payload(tag: str, value: str | Column) -> Column:
    """One XML element holding the business key, e.g. <OrderNumber>7</OrderNumber>.

    NULL propagates, like string concatenation in the warehouse's SQL.
    """
    return F.concat(F.lit(f"<{tag}>"), col(value).cast("string"), F.lit(f"</{tag}>"))


# One element <T>v</T>: T of ASCII letters, the closing tag equal to the
# opening one, v without '<'.
PAYLOAD_PATTERN = r"^<([A-Za-z]+)>([^<]*)</([A-Za-z]+)>\z"


def payload_tag(row_data: str | Column) -> Column:
    c = col(row_data)
    ok = c.rlike(PAYLOAD_PATTERN) & (
        F.regexp_extract(c, PAYLOAD_PATTERN, 1) == F.regexp_extract(c, PAYLOAD_PATTERN, 3))
    return F.when(ok, F.regexp_extract(c, PAYLOAD_PATTERN, 1))


def payload_value(row_data: str | Column) -> Column:
    c = col(row_data)
    return F.when(payload_tag(c).isNotNull(), F.regexp_extract(c, PAYLOAD_PATTERN, 2))


def too_wide(c: str | Column, width: int) -> Column:
    """True when the text is longer than ``width`` characters (no trimming)."""
    return F.char_length(col(c)) > F.lit(width)


def raw_time_out_of_range(ts: str | Column) -> Column:
    """A change-feed time the warehouse cannot store once rounded."""
    c = col(ts)
    return (c < F.lit(model.TIME_MIN).cast("timestamp_ntz")) | (
        c > F.lit(model.TIME_MAX_RAW).cast("timestamp_ntz"))


def money_out_of_range(m: str | Column) -> Column:
    c = col(m)
    return (c < F.lit(model.MONEY_MIN)) | (c > F.lit(model.MONEY_MAX))


def wall_clock(value) -> Column:
    """A Python datetime as a timestamp_ntz literal, whatever the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def coalesce_zero_key(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(model.UNKNOWN_KEY).cast("bigint"))


def coalesce_zero_money(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(model.MONEY))
