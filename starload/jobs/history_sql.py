"""Reference SQL (DuckDB dialect) stating what the history jobs return."""

from starload.jobs.loads_sql import INCREMENTAL

_DIFFERS = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in
                       ("customer_key", "date_key", "datetime_utc", "product_key", "amount"))

_STATES = INCREMENTAL + f""",
every_state AS (
  SELECT order_number, CAST(NULL AS BIGINT) AS from_batch, customer_key, date_key, datetime_utc, product_key, amount FROM dw_order
  UNION ALL SELECT order_number, batch_id, customer_key, date_key, datetime_utc, product_key, amount FROM resolved
),
new_state AS (
  SELECT * FROM every_state WINDOW w AS (PARTITION BY order_number ORDER BY from_batch NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR {_DIFFERS}
),
states AS (
  SELECT order_number, from_batch,
         lead(from_batch) OVER (PARTITION BY order_number ORDER BY from_batch NULLS FIRST) AS to_batch,
         customer_key, date_key, datetime_utc, product_key, amount
  FROM new_state
)"""

ORDER_STATE_HISTORY = _STATES + "\nSELECT * FROM states"

# Counts the orders as they stood after each batch, and compares them with those before it.
ORDER_BACKLOG_BY_BATCH = _STATES + """,
after_batch AS (
  SELECT b.batch_id, s.*, s.customer_key = 0 OR s.date_key = 0 OR s.product_key = 0 AS parked
  FROM (SELECT DISTINCT batch_id FROM accepted) b
  JOIN states s ON coalesce(s.from_batch <= b.batch_id, true) AND coalesce(s.to_batch > b.batch_id, true)
),
before_batch AS (
  SELECT b.batch_id, s.order_number, s.customer_key = 0 OR s.date_key = 0 OR s.product_key = 0 AS parked
  FROM (SELECT DISTINCT batch_id FROM accepted) b
  JOIN states s ON coalesce(s.from_batch < b.batch_id, true) AND coalesce(s.to_batch >= b.batch_id, true)
)
SELECT a.batch_id, count(*) FILTER (a.parked) AS parked_orders, count(*) FILTER (a.customer_key = 0) AS unknown_customer,
       count(*) FILTER (a.date_key = 0) AS unknown_date, count(*) FILTER (a.product_key = 0) AS unknown_product,
       count(*) FILTER (a.parked AND NOT coalesce(b.parked, false)) AS newly_parked,
       count(*) FILTER (NOT a.parked AND coalesce(b.parked, false)) AS repaired
FROM after_batch a LEFT JOIN before_batch b ON b.batch_id = a.batch_id AND b.order_number = a.order_number
GROUP BY a.batch_id"""

_KNOWN = """
WITH known AS (
  SELECT f.order_number, f.datetime_utc, c.customer_key, c.customer_id, c.address_line1, c.postal_code
  FROM dw_order f JOIN dw_customer c ON c.customer_key = f.customer_key
  WHERE f.datetime_utc IS NOT NULL AND f.customer_key <> 0 AND c.customer_id IS NOT NULL
)"""

CUSTOMER_ADDRESS_PERIODS = _KNOWN + """,
marked AS (
  SELECT *, CASE WHEN customer_key = lag(customer_key) OVER w THEN 0 ELSE 1 END AS opens FROM known
  WINDOW w AS (PARTITION BY customer_id ORDER BY datetime_utc, order_number)
),
numbered AS (
  SELECT *, CAST(sum(opens) OVER (PARTITION BY customer_id ORDER BY datetime_utc, order_number) AS BIGINT) AS period_no FROM marked
),
periods AS (
  SELECT customer_id, period_no, customer_key, address_line1, postal_code, min(datetime_utc) AS valid_from, count(*) AS orders
  FROM numbered GROUP BY ALL
)
SELECT customer_id, period_no, customer_key, address_line1, postal_code, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, orders
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY period_no)"""

CUSTOMER_RETENTION = _KNOWN + """,
quarters AS (
  SELECT customer_id, CAST(date_trunc('quarter', datetime_utc) AS DATE) AS q, 
         CAST(date_trunc('quarter', min(datetime_utc) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_start
  FROM known
),
cells AS (SELECT cohort_start, q, count(DISTINCT customer_id) AS customers, count(*) AS orders FROM quarters GROUP BY ALL),
sizes AS (SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size FROM quarters GROUP BY ALL)
SELECT cohort_start, CAST(date_diff('quarter', cohort_start, q) AS INTEGER) AS quarters_after, cohort_size, customers, orders,
       customers / cohort_size AS share
FROM cells JOIN sizes USING (cohort_start)"""

RESTATED_MONTHS = INCREMENTAL + """,
old AS (SELECT d.year, d.month, count(*) AS n, sum(f.amount) AS amount FROM dw_order f
        LEFT JOIN dw_date d ON d.date_key = f.date_key AND d.date_key <> 0 GROUP BY ALL),
new AS (SELECT d.year, d.month, count(*) AS n, sum(f.amount) AS amount FROM f_final f
        LEFT JOIN d_final d ON d.date_key = f.date_key AND d.date_key <> 0 GROUP BY ALL)
SELECT coalesce(n.year, o.year) AS year, coalesce(n.month, o.month) AS month,
       coalesce(o.n, 0) AS orders_before, coalesce(n.n, 0) AS orders_after,
       coalesce(o.amount, 0) AS amount_before, coalesce(n.amount, 0) AS amount_after
FROM old o FULL JOIN new n ON n.year IS NOT DISTINCT FROM o.year AND n.month IS NOT DISTINCT FROM o.month
WHERE o.n IS DISTINCT FROM n.n OR o.amount IS DISTINCT FROM n.amount"""

SALES_ROLLUP = """
SELECT CASE grouping(d.year, d.quarter, c.state_province) WHEN 0 THEN 'state' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
       ELSE 'total' END AS level,
       d.year, d.quarter, c.state_province, count(*) AS orders, count(DISTINCT c.customer_id) AS customers,
       sum(f.amount) AS total_amount
FROM dw_order f JOIN dw_customer c ON c.customer_key = f.customer_key JOIN dw_date d ON d.date_key = f.date_key
GROUP BY GROUPING SETS ((d.year, d.quarter, c.state_province), (d.year, d.quarter), (d.year), ())"""
