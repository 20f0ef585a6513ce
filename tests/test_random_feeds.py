"""Random small inputs against the reference SQL.

Change feeds are drawn with NULLs, repeated orders inside a batch (which
reject the batch), re-sent orders across batches, case and blank variants of
text and times on the rounding edges; each loads into an empty warehouse and
every table and the audit content is compared with SQL run by DuckDB.
Landing lines are drawn from valid and invalid field texts and staging is
compared the same way.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feeds import feed
from oracle import assert_same
from starload import model
from starload.jobs import loads_sql, staging_sql
from starload.operators import staging as S
from starload.plans.warehouse import Warehouse

TIMES = [None, dt.datetime(2021, 3, 1, 10, 0, 29, 998000), dt.datetime(2021, 3, 1, 10, 0, 29, 999000),
         dt.datetime(2021, 12, 31, 23, 59, 30), dt.datetime(2022, 1, 1, 8, 15)]
TEXT = [None, "Ann", "ann ", "Zoe"]
ADDRESS = [None, "Main St", "MAIN ST "]
POSTAL = [None, "111", "222"]
MONEY = [None, Decimal("1.0000"), Decimal("2.5000"), Decimal("-3.0000")]


def rows_strategy():
    row = st.tuples(
        st.integers(1, 4),                                # batch_id
        st.sampled_from([None, 1, 2]),                    # customer_id
        st.sampled_from(TEXT),                            # customer_full_name
        st.sampled_from(ADDRESS),                         # customer_address_line1
        st.sampled_from(TEXT),                            # customer_city
        st.sampled_from(POSTAL),                          # customer_postal_code
        st.sampled_from(TEXT),                            # customer_state_province
        st.one_of(st.integers(1, 8), st.just(None)),      # order_number
        st.sampled_from(TIMES),                           # order_datetime_utc
        st.sampled_from(MONEY),                           # order_amount
        st.sampled_from([None, 5, 6]),                    # product_id
        st.sampled_from(TEXT),                            # product_description
        st.sampled_from(MONEY),                           # product_price
    )
    return st.lists(row, min_size=1, max_size=14)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy())
def test_load_of_random_feed_matches_reference_sql(spark, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    changes = feed(spark, rows)
    changes.coalesce(1).write.parquet(f"{folder}/order_changes.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_changes AS SELECT * FROM read_parquet('{folder}/order_changes.parquet/*.parquet')")
    wh = Warehouse.create(spark, f"{folder}/wh")
    wh.load(spark.read.parquet(f"{folder}/order_changes.parquet"))
    assert_same(wh.table("customer"), con, loads_sql.LOAD_WAREHOUSE_CUSTOMERS, label="customers")
    assert_same(wh.table("product"), con, loads_sql.LOAD_WAREHOUSE_PRODUCTS, label="products")
    assert_same(wh.table("date"), con, loads_sql.LOAD_WAREHOUSE_DATES, label="dates")
    assert_same(wh.table("fact").drop("partition_info"), con, loads_sql.LOAD_WAREHOUSE_FACT,
                label="fact")
    assert_same(wh.table("audit"), con, loads_sql.LOAD_WAREHOUSE_AUDIT_CHANGES,
                ["change_type", "table_name", "row_key", "row_data"], label="audit")


# Field pieces for landing lines, valid and invalid; the values are made up
# for the test.
ID_TEXT = ["", " ", "7", " 12 ", "-3", "007", "+5", "1.0", "SKU-unknown", "99999999999999999999"]
MONEY_TEXT = ["", "5", "5.5", "-0.25", "1.23456", "$3", "1,50", "1.", ".5", " 2.0000 "]
TIME_TEXT = ["", "01-02-2020 10:00:31", "02-29-2020 23:59:30", "02-29-2021 10:00:00",
             "2020-01-02 10:00:00", "12-31-1899 23:59:59", "06-06-2079 23:59:29",
             "06-06-2079 23:59:30", "01-02-2020 24:00:00", " 03-04-2020 05:06:07 "]
NAME_TEXT = ["", "   ", "Ann", "Ann ", "Zoë", "x" * 65, "y" * 32, "y" * 33]


def lines_strategy():
    line = st.tuples(
        st.sampled_from(["a.csv", "b.csv"]), st.integers(1, 6),
        st.sampled_from(ID_TEXT), st.sampled_from(NAME_TEXT), st.sampled_from(NAME_TEXT),
        st.sampled_from(NAME_TEXT), st.sampled_from(["", "111", "1234567890123456", "12345678901234567"]),
        st.sampled_from(NAME_TEXT), st.sampled_from(ID_TEXT), st.sampled_from(TIME_TEXT),
        st.sampled_from(MONEY_TEXT), st.sampled_from(ID_TEXT), st.sampled_from(NAME_TEXT),
        st.sampled_from(MONEY_TEXT))
    return st.lists(line, min_size=1, max_size=16)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy())
def test_staging_of_random_lines_matches_reference_sql(spark, lines):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    received = dt.datetime(2020, 1, 5)
    # Copies of one (file, line) are identical: keep the first drawn content.
    distinct = {}
    for line in lines:
        distinct.setdefault((line[0], line[1]), line)
    raw = [distinct[(f, n)] + (received,) for f, n, *_ in lines]
    spark.createDataFrame(raw, model.RAW_CHANGE_LINES).coalesce(1) \
        .write.parquet(f"{folder}/raw_change_lines.parquet")
    con = duckdb.connect()
    con.execute("CREATE VIEW raw_change_lines AS SELECT * FROM "
                f"read_parquet('{folder}/raw_change_lines.parquet/*.parquet')")
    parsed = S.parse_lines(S.distinct_lines(
        spark.read.schema(model.RAW_CHANGE_LINES).parquet(f"{folder}/raw_change_lines.parquet")))
    assert_same(S.staged_rows(parsed), con, staging_sql.STAGE_RAW_LINES, label="staged")
    assert_same(S.quarantined_rows(parsed), con, staging_sql.QUARANTINE_RAW_LINES, label="quarantine")
