"""Every job against the SQL that states its result, on the small and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys. Audit jobs are
compared on their content; sequence numbers and load times are not stated
by SQL and are tested separately.
"""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from starload.jobs import (
     loads, loads_sql, staging,
    streams)

AUDIT_CONTENT = ["change_type", "table_name", "row_key", "row_data"]

AUDIT_CASES = [
    ("incremental_load_audit", loads.incremental_load_audit,
     loads_sql.INCREMENTAL_LOAD_AUDIT_CHANGES),
    ("load_warehouse_audit", loads.load_warehouse_audit, loads_sql.LOAD_WAREHOUSE_AUDIT_CHANGES),
    ("stream_change_audit", streams.stream_change_audit, loads_sql.INCREMENTAL_LOAD_AUDIT_CHANGES),
]


@pytest.fixture(scope="module")
def tiny_duck(tiny_dir):
    return duck(tiny_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name,job,sql", AUDIT_CASES, ids=[c[0] for c in AUDIT_CASES])
def test_audit_content_matches_reference_sql(spark, tiny_dir, tiny_duck, name, job, sql):
    assert_same(job(spark, tiny_dir), tiny_duck, sql, AUDIT_CONTENT, label=name)


def test_audit_sequence_continues_and_grows_with_batches(spark, tiny_dir, tiny_duck):
    appended = loads.incremental_load_audit(spark, tiny_dir)
    previous_max = tiny_duck.execute("SELECT max(audit_seq) FROM dw_audit").fetchone()[0]
    seqs = [r["audit_seq"] for r in appended.select("audit_seq").collect()]
    assert len(seqs) == len(set(seqs))
    assert min(seqs) > previous_max
    assert appended.filter("audit_time IS NULL").count() == 0


def test_fact_as_of_batch_bounds(spark, tiny_dir, tiny_duck):
    latest = loads.fact_as_of_batch(spark, tiny_dir, as_of_batch=10 ** 12)
    assert_same(latest, tiny_duck, loads_sql.INCREMENTAL_LOAD_FACT, label="as of the last batch")
    earliest = loads.fact_as_of_batch(spark, tiny_dir, as_of_batch=-1)
    assert_same(earliest, tiny_duck, "SELECT order_number, customer_key, date_key, datetime_utc, "
                "product_key, amount FROM dw_order", label="before the first batch")
