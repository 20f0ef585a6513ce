"""Reference SQL (DuckDB dialect) stating what the change-feed jobs return.

Each constant reads the input tables as views named after them. Shared
fragments spell out the rules once: which batches are accepted, and how a
change row's time is rounded to the stored minute.
"""

# Batches a load may apply: no NULL or repeated order number, no text over
# its width, no time outside the storable range.
REJECTED_BATCHES = """
  SELECT batch_id FROM order_changes GROUP BY batch_id, order_number
  HAVING order_number IS NULL OR count(*) > 1
  UNION
  SELECT batch_id FROM order_changes
  WHERE length(customer_full_name) > 64 OR length(customer_address_line1) > 32
     OR length(customer_city) > 32 OR length(customer_postal_code) > 16
     OR length(customer_state_province) > 32 OR length(product_description) > 64
     OR order_datetime_utc < TIMESTAMP '1900-01-01 00:00:00'
     OR order_datetime_utc > TIMESTAMP '2079-06-06 23:59:29.998'
"""

ACCEPTED = f"""
accepted AS (
  SELECT o.* FROM order_changes o
  WHERE NOT EXISTS (SELECT 1 FROM ({REJECTED_BATCHES}) r WHERE r.batch_id = o.batch_id)
)"""

# Minute rounding: up at 29.999 s or more, otherwise down.
STAGED_TIME = "date_trunc('minute', {ts} + to_microseconds(30001000))"

VALIDATE_CHANGE_BATCHES = f"""
WITH per_order AS (
  SELECT batch_id, order_number, count(*) AS n,
         bool_or(coalesce(length(customer_full_name) > 64 OR length(customer_address_line1) > 32
             OR length(customer_city) > 32 OR length(customer_postal_code) > 16
             OR length(customer_state_province) > 32 OR length(product_description) > 64, false)) AS wide,
         bool_or(coalesce(order_datetime_utc < TIMESTAMP '1900-01-01 00:00:00'
             OR order_datetime_utc > TIMESTAMP '2079-06-06 23:59:29.998', false)) AS bad_time
  FROM order_changes GROUP BY batch_id, order_number
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS row_count,
       bool_or(order_number IS NULL) AS null_order,
       bool_or(order_number IS NOT NULL AND n > 1) AS repeated_order,
       bool_or(wide) AS too_wide, bool_or(bad_time) AS bad_time,
       NOT (bool_or(order_number IS NULL) OR bool_or(order_number IS NOT NULL AND n > 1)
            OR bool_or(wide) OR bool_or(bad_time)) AS accepted
FROM per_order GROUP BY batch_id
"""

CHECK_BATCH_ORDER_KEYS = """
SELECT batch_id, order_number, count(*) AS occurrences,
       count(DISTINCT (customer_id, customer_full_name, customer_address_line1, customer_city,
                       customer_postal_code, customer_state_province, order_number,
                       order_datetime_utc, order_amount, product_id, product_description,
                       product_price)) = 1 AS identical
FROM order_changes WHERE order_number IS NOT NULL
GROUP BY batch_id, order_number HAVING count(*) > 1
"""

CHECK_CHANGE_NOT_NULL = """
SELECT batch_id, count(*) AS null_order_rows FROM order_changes
WHERE order_number IS NULL GROUP BY batch_id
"""

CHECK_CHANGE_DOMAINS = """
SELECT batch_id, order_number, column_name, rule, value_length FROM (
  SELECT batch_id, order_number, 'customer_full_name' AS column_name, 'too_wide' AS rule,
         CAST(length(customer_full_name) AS INTEGER) AS value_length
  FROM order_changes WHERE length(customer_full_name) > 64
  UNION ALL SELECT batch_id, order_number, 'customer_address_line1', 'too_wide',
         CAST(length(customer_address_line1) AS INTEGER)
  FROM order_changes WHERE length(customer_address_line1) > 32
  UNION ALL SELECT batch_id, order_number, 'customer_city', 'too_wide',
         CAST(length(customer_city) AS INTEGER)
  FROM order_changes WHERE length(customer_city) > 32
  UNION ALL SELECT batch_id, order_number, 'customer_postal_code', 'too_wide',
         CAST(length(customer_postal_code) AS INTEGER)
  FROM order_changes WHERE length(customer_postal_code) > 16
  UNION ALL SELECT batch_id, order_number, 'customer_state_province', 'too_wide',
         CAST(length(customer_state_province) AS INTEGER)
  FROM order_changes WHERE length(customer_state_province) > 32
  UNION ALL SELECT batch_id, order_number, 'product_description', 'too_wide',
         CAST(length(product_description) AS INTEGER)
  FROM order_changes WHERE length(product_description) > 64
  UNION ALL SELECT batch_id, order_number, 'order_datetime_utc', 'out_of_range', CAST(NULL AS INTEGER)
  FROM order_changes WHERE order_datetime_utc < TIMESTAMP '1900-01-01 00:00:00'
     OR order_datetime_utc > TIMESTAMP '2079-06-06 23:59:29.998'
  UNION ALL SELECT batch_id, order_number, 'order_amount', 'out_of_range', CAST(NULL AS INTEGER)
  FROM order_changes WHERE order_amount < -922337203685477.5808 OR order_amount > 922337203685477.5807
  UNION ALL SELECT batch_id, order_number, 'product_price', 'out_of_range', CAST(NULL AS INTEGER)
  FROM order_changes WHERE product_price < -922337203685477.5808 OR product_price > 922337203685477.5807
)
"""

NET_CHANGE_SET = f"""
WITH {ACCEPTED}
SELECT batch_id, customer_id, customer_full_name, customer_address_line1, customer_city,
       customer_postal_code, customer_state_province, order_number, order_datetime_utc,
       order_amount, product_id, product_description, product_price
FROM accepted WHERE order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY batch_id DESC) = 1
"""

STAGED_ORDER_TIMES = f"""
WITH {ACCEPTED}
SELECT batch_id, order_number, {STAGED_TIME.format(ts="order_datetime_utc")} AS staged_time,
       CAST({STAGED_TIME.format(ts="order_datetime_utc")} AS DATE) AS order_date
FROM accepted WHERE order_datetime_utc IS NOT NULL
"""

PROFILE_CHANGE_BATCHES = """
SELECT batch_id, count(*) AS rows, count(DISTINCT order_number) AS distinct_orders,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       count(*) FILTER (WHERE order_datetime_utc IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE order_amount IS NULL) AS null_amount_rows,
       min(order_datetime_utc) AS min_time, max(order_datetime_utc) AS max_time,
       CAST(sum(order_amount) AS DECIMAL(29,4)) AS total_amount
FROM order_changes GROUP BY batch_id
"""

RECONCILE_BATCH_MANIFEST = """
WITH actual AS (SELECT batch_id, count(*) AS n FROM order_changes GROUP BY batch_id),
listed AS (
  SELECT m.batch_id, m.declared_rows,
         EXISTS (SELECT 1 FROM change_batches e
                 WHERE e.batch_id < m.batch_id AND e.published_at > m.published_at) AS late
  FROM change_batches m
)
SELECT coalesce(l.batch_id, a.batch_id) AS batch_id, l.declared_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN l.batch_id IS NULL THEN 'unlisted'
            WHEN l.declared_rows > 0 AND coalesce(a.n, 0) = 0 THEN 'missing'
            WHEN l.declared_rows = 0 AND coalesce(a.n, 0) = 0 THEN 'empty'
            WHEN l.declared_rows IS DISTINCT FROM coalesce(a.n, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS status,
       CASE WHEN l.batch_id IS NOT NULL THEN l.late END AS published_late
FROM listed l FULL OUTER JOIN actual a ON l.batch_id = a.batch_id
"""

RESENT_ORDERS = f"""
WITH {ACCEPTED},
per_order AS (
  SELECT order_number, count(*) AS arrivals, min(batch_id) AS first_batch_id,
         max(batch_id) AS last_batch_id,
         count(DISTINCT (customer_id, customer_full_name, customer_address_line1, customer_city,
                         customer_postal_code, customer_state_province, order_number,
                         order_datetime_utc, order_amount, product_id, product_description,
                         product_price)) > 1 AS changed
  FROM accepted WHERE order_number IS NOT NULL GROUP BY order_number
)
SELECT p.order_number, p.arrivals, p.first_batch_id, p.last_batch_id,
       EXISTS (SELECT 1 FROM dw_order d WHERE d.order_number = p.order_number) AS in_dw_order,
       p.changed
FROM per_order p
WHERE p.arrivals >= 2 OR EXISTS (SELECT 1 FROM dw_order d WHERE d.order_number = p.order_number)
"""

EARLY_ARRIVING_ORDERS = f"""
WITH {ACCEPTED},
rows AS (SELECT order_number, batch_id, customer_id IS NOT NULL AS has_customer
         FROM accepted WHERE order_number IS NOT NULL),
firsts AS (SELECT order_number, min(batch_id) AS first_batch FROM rows GROUP BY order_number),
lasts AS (SELECT order_number, has_customer AS last_has FROM rows
          QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY batch_id DESC) = 1),
from_dw AS (SELECT order_number, CAST(NULL AS BIGINT) AS first_batch_id FROM dw_order
            WHERE customer_key = 0),
from_feed AS (
  SELECT f.order_number, f.first_batch AS first_batch_id FROM firsts f
  JOIN rows r ON r.order_number = f.order_number AND r.batch_id = f.first_batch
  WHERE NOT r.has_customer
    AND NOT EXISTS (SELECT 1 FROM dw_order d WHERE d.order_number = f.order_number)
),
early AS (SELECT * FROM from_dw UNION ALL SELECT * FROM from_feed)
SELECT e.order_number, e.first_batch_id,
       (SELECT min(r.batch_id) FROM rows r WHERE r.order_number = e.order_number AND r.has_customer
          AND (e.first_batch_id IS NULL OR r.batch_id > e.first_batch_id)) AS repaired_batch_id,
       coalesce(NOT l.last_has, true) AS still_unknown
FROM early e LEFT JOIN lasts l ON l.order_number = e.order_number
"""

ORDER_LATENESS_BY_BATCH = f"""
WITH {ACCEPTED},
timed AS (
  SELECT batch_id, CAST({STAGED_TIME.format(ts="order_datetime_utc")} AS DATE) AS order_date
  FROM accepted WHERE order_datetime_utc IS NOT NULL
)
SELECT b.batch_id, m.published_at, count(t.order_date) AS timed_rows,
       count(*) FILTER (WHERE date_diff('day', t.order_date, CAST(m.published_at AS DATE)) > 30)
         AS late_rows,
       CAST(max(date_diff('day', t.order_date, CAST(m.published_at AS DATE))) AS INTEGER)
         AS max_lag_days
FROM (SELECT DISTINCT batch_id FROM accepted) b
LEFT JOIN change_batches m ON m.batch_id = b.batch_id
LEFT JOIN timed t ON t.batch_id = b.batch_id
GROUP BY b.batch_id, m.published_at
"""
