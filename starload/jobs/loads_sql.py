"""Reference SQL (DuckDB dialect) stating what the load jobs return.

Loading accepted batches one after another has a closed form, used here:
a dimension version keeps the collapsed values of the last batch carrying
it and gets its key from (first batch carrying it, version key); each order
keeps its last arrival; audit rows follow from comparing each batch with the
previous state of the same version or order. The constants take the
existing warehouse (``dw_*`` views) or, for the ``LOAD_WAREHOUSE_*`` ones,
an empty warehouse holding only the unknown members.
"""

from starload.jobs.feed_sql import ACCEPTED, REJECTED_BATCHES, STAGED_TIME
from starload.jobs.staging_sql import STAGE_RAW_LINES

EMPTY_CUSTOMER = ("(SELECT CAST(0 AS BIGINT) AS customer_key, CAST(NULL AS BIGINT) AS customer_id, "
                  "CAST(NULL AS VARCHAR) AS full_name, CAST(NULL AS VARCHAR) AS address_line1, "
                  "CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS postal_code, "
                  "CAST(NULL AS VARCHAR) AS state_province)")
EMPTY_PRODUCT = ("(SELECT CAST(0 AS BIGINT) AS product_key, CAST(NULL AS BIGINT) AS product_id, "
                 "CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DECIMAL(19,4)) AS price)")
EMPTY_DATE = ("(SELECT CAST(0 AS BIGINT) AS date_key, CAST(NULL AS DATE) AS date, "
              "CAST(NULL AS INTEGER) AS month, CAST(NULL AS VARCHAR) AS month_name, "
              "CAST(NULL AS INTEGER) AS quarter, CAST(NULL AS INTEGER) AS year)")
EMPTY_FACT = ("(SELECT CAST(NULL AS BIGINT) AS order_number, CAST(NULL AS BIGINT) AS customer_key, "
              "CAST(NULL AS BIGINT) AS date_key, CAST(NULL AS TIMESTAMP) AS datetime_utc, "
              "CAST(NULL AS BIGINT) AS product_key, CAST(NULL AS DECIMAL(19,4)) AS amount "
              "WHERE false)")


# Accepted batches up to the median accepted batch id.
ACCEPTED_UP_TO_MEDIAN = ACCEPTED.replace("accepted AS (", "accepted_all AS (", 1) + """,
accepted AS (
  SELECT * FROM accepted_all
  WHERE batch_id <= (SELECT quantile_disc(batch_id, 0.5)
                     FROM (SELECT DISTINCT batch_id FROM accepted_all))
)"""


def _ctes(cust: str, prod: str, dates: str, fact: str, accepted: str = ACCEPTED) -> str:
    """Every intermediate of a load onto the given starting tables."""
    st = STAGED_TIME.format(ts="order_datetime_utc")
    return f"""
WITH {accepted},
staged AS (SELECT *, {st} AS st, CAST({st} AS DATE) AS od FROM accepted),
c_grp AS (
  SELECT batch_id, customer_id, customer_address_line1 AS address_line1,
         customer_postal_code AS postal_code, min(customer_full_name) AS full_name,
         min(customer_city) AS city, min(customer_state_province) AS state_province
  FROM accepted WHERE customer_id IS NOT NULL
  GROUP BY batch_id, customer_id, customer_address_line1, customer_postal_code
),
c_last AS (SELECT * FROM c_grp QUALIFY row_number() OVER (
  PARTITION BY customer_id, address_line1, postal_code ORDER BY batch_id DESC) = 1),
c_new AS (
  SELECT customer_id, address_line1, postal_code, min(batch_id) AS first_batch FROM c_grp g
  WHERE NOT EXISTS (SELECT 1 FROM {cust} d WHERE d.customer_id = g.customer_id
        AND d.address_line1 IS NOT DISTINCT FROM g.address_line1
        AND d.postal_code IS NOT DISTINCT FROM g.postal_code)
  GROUP BY customer_id, address_line1, postal_code
),
c_keys AS (
  SELECT customer_key, customer_id, address_line1, postal_code FROM {cust}
  UNION ALL
  SELECT (SELECT coalesce(max(customer_key), 0) FROM {cust}) + row_number() OVER (
           ORDER BY first_batch, customer_id NULLS FIRST, address_line1 NULLS FIRST,
                    postal_code NULLS FIRST),
         customer_id, address_line1, postal_code FROM c_new
),
c_final AS (
  SELECT k.customer_key, k.customer_id,
         CASE WHEN l.customer_id IS NULL THEN d.full_name ELSE l.full_name END AS full_name,
         k.address_line1,
         CASE WHEN l.customer_id IS NULL THEN d.city ELSE l.city END AS city,
         k.postal_code,
         CASE WHEN l.customer_id IS NULL THEN d.state_province ELSE l.state_province END AS state_province
  FROM c_keys k
  LEFT JOIN {cust} d ON d.customer_key = k.customer_key
  LEFT JOIN c_last l ON l.customer_id = k.customer_id
       AND l.address_line1 IS NOT DISTINCT FROM k.address_line1
       AND l.postal_code IS NOT DISTINCT FROM k.postal_code
),
p_grp AS (
  SELECT batch_id, product_id, product_price AS price, min(product_description) AS description
  FROM accepted WHERE product_id IS NOT NULL GROUP BY batch_id, product_id, product_price
),
p_last AS (SELECT * FROM p_grp QUALIFY row_number() OVER (
  PARTITION BY product_id, price ORDER BY batch_id DESC) = 1),
p_new AS (
  SELECT product_id, price, min(batch_id) AS first_batch FROM p_grp g
  WHERE NOT EXISTS (SELECT 1 FROM {prod} d WHERE d.product_id = g.product_id
        AND d.price IS NOT DISTINCT FROM g.price)
  GROUP BY product_id, price
),
p_keys AS (
  SELECT product_key, product_id, price FROM {prod}
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM {prod}) + row_number() OVER (
           ORDER BY first_batch, product_id NULLS FIRST, price NULLS FIRST),
         product_id, price FROM p_new
),
p_final AS (
  SELECT k.product_key, k.product_id,
         CASE WHEN l.product_id IS NULL THEN d.description ELSE l.description END AS description,
         k.price
  FROM p_keys k
  LEFT JOIN {prod} d ON d.product_key = k.product_key
  LEFT JOIN p_last l ON l.product_id = k.product_id AND l.price IS NOT DISTINCT FROM k.price
),
d_new AS (
  SELECT od AS date, min(batch_id) AS first_batch FROM staged
  WHERE od IS NOT NULL AND od NOT IN (SELECT date FROM {dates} WHERE date IS NOT NULL)
  GROUP BY od
),
d_added AS (
  SELECT (SELECT coalesce(max(date_key), 0) FROM {dates}) + row_number() OVER (
           ORDER BY first_batch, date) AS date_key,
         date, CAST(month(date) AS INTEGER) AS month, monthname(date) AS month_name,
         CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year,
         first_batch
  FROM d_new
),
d_final AS (
  SELECT date_key, date, month, month_name, quarter, year FROM {dates}
  UNION ALL SELECT date_key, date, month, month_name, quarter, year FROM d_added
),
d_lookup AS (SELECT date, min(date_key) AS date_key FROM d_final WHERE date IS NOT NULL GROUP BY date),
resolved AS (
  SELECT s.batch_id, s.order_number,
         CASE WHEN s.customer_id IS NULL THEN 0 ELSE c.customer_key END AS customer_key,
         CASE WHEN s.st IS NULL THEN 0 ELSE coalesce(dl.date_key, 0) END AS date_key,
         s.st AS datetime_utc,
         CASE WHEN s.product_id IS NULL THEN 0 ELSE p.product_key END AS product_key,
         coalesce(s.order_amount, 0) AS amount
  FROM staged s
  LEFT JOIN c_keys c ON c.customer_id = s.customer_id
       AND c.address_line1 IS NOT DISTINCT FROM s.customer_address_line1
       AND c.postal_code IS NOT DISTINCT FROM s.customer_postal_code
  LEFT JOIN p_keys p ON p.product_id = s.product_id AND p.price IS NOT DISTINCT FROM s.product_price
  LEFT JOIN d_lookup dl ON dl.date = s.od
),
f_last AS (SELECT * FROM resolved QUALIFY row_number() OVER (
  PARTITION BY order_number ORDER BY batch_id DESC) = 1),
f_final AS (
  SELECT order_number, customer_key, date_key, datetime_utc, product_key, amount FROM {fact} f
  WHERE NOT EXISTS (SELECT 1 FROM f_last l WHERE l.order_number = f.order_number)
  UNION ALL
  SELECT order_number, customer_key, date_key, datetime_utc, product_key, amount FROM f_last
),
c_chain AS (
  SELECT g.*, d.customer_key AS stored_key, d.full_name AS s_name, d.city AS s_city,
         d.state_province AS s_state,
         row_number() OVER w AS rn, lag(g.full_name) OVER w AS p_name,
         lag(g.city) OVER w AS p_city, lag(g.state_province) OVER w AS p_state
  FROM c_grp g LEFT JOIN {cust} d ON d.customer_id = g.customer_id
       AND d.address_line1 IS NOT DISTINCT FROM g.address_line1
       AND d.postal_code IS NOT DISTINCT FROM g.postal_code
  WINDOW w AS (PARTITION BY g.customer_id, g.address_line1, g.postal_code ORDER BY g.batch_id)
),
c_audit AS (
  SELECT CASE WHEN rn = 1 AND stored_key IS NULL THEN 'Type 2 (Add Row)'
              ELSE 'Type 1 (Overwrite)' END AS change_type,
         'DimCustomer' AS table_name, k.customer_key AS row_key,
         '<CustomerID>' || CAST(ch.customer_id AS VARCHAR) || '</CustomerID>' AS row_data
  FROM c_chain ch JOIN c_keys k ON k.customer_id = ch.customer_id
       AND k.address_line1 IS NOT DISTINCT FROM ch.address_line1
       AND k.postal_code IS NOT DISTINCT FROM ch.postal_code
  WHERE (rn = 1 AND stored_key IS NULL)
     OR (rn = 1 AND stored_key IS NOT NULL AND (s_name IS DISTINCT FROM full_name
         OR s_city IS DISTINCT FROM city OR s_state IS DISTINCT FROM state_province))
     OR (rn > 1 AND (p_name IS DISTINCT FROM full_name OR p_city IS DISTINCT FROM city
         OR p_state IS DISTINCT FROM state_province))
),
p_chain AS (
  SELECT g.*, d.product_key AS stored_key, d.description AS s_desc,
         row_number() OVER w AS rn, lag(g.description) OVER w AS p_desc
  FROM p_grp g LEFT JOIN {prod} d ON d.product_id = g.product_id
       AND d.price IS NOT DISTINCT FROM g.price
  WINDOW w AS (PARTITION BY g.product_id, g.price ORDER BY g.batch_id)
),
p_audit AS (
  SELECT CASE WHEN rn = 1 AND stored_key IS NULL THEN 'Type 2 (Add Row)'
              ELSE 'Type 1 (Overwrite)' END AS change_type,
         'DimProduct' AS table_name, k.product_key AS row_key,
         '<ProductID>' || CAST(ch.product_id AS VARCHAR) || '</ProductID>' AS row_data
  FROM p_chain ch JOIN p_keys k ON k.product_id = ch.product_id
       AND k.price IS NOT DISTINCT FROM ch.price
  WHERE (rn = 1 AND stored_key IS NULL)
     OR (rn = 1 AND stored_key IS NOT NULL AND s_desc IS DISTINCT FROM description)
     OR (rn > 1 AND p_desc IS DISTINCT FROM description)
),
d_audit AS (
  SELECT 'Type 2 (Add Row)' AS change_type, 'DimDate' AS table_name, date_key AS row_key,
         '<Date>' || strftime(date, '%Y-%m-%d') || '</Date>' AS row_data
  FROM d_added
),
f_chain AS (
  SELECT r.*, f.order_number IS NOT NULL AS stored,
         f.customer_key AS s_c, f.date_key AS s_d, f.datetime_utc AS s_t, f.product_key AS s_p,
         f.amount AS s_a, row_number() OVER w AS rn,
         lag(r.customer_key) OVER w AS p_c, lag(r.date_key) OVER w AS p_d,
         lag(r.datetime_utc) OVER w AS p_t, lag(r.product_key) OVER w AS p_p,
         lag(r.amount) OVER w AS p_a
  FROM resolved r LEFT JOIN {fact} f ON f.order_number = r.order_number
  WINDOW w AS (PARTITION BY r.order_number ORDER BY r.batch_id)
),
f_audit AS (
  SELECT CASE WHEN rn = 1 AND NOT stored THEN 'Type 2 (Add Row)'
              ELSE 'Type 1 (Overwrite)' END AS change_type,
         'FactOrder' AS table_name, CAST(NULL AS BIGINT) AS row_key,
         '<OrderNumber>' || CAST(order_number AS VARCHAR) || '</OrderNumber>' AS row_data
  FROM f_chain
  WHERE (rn = 1 AND NOT stored)
     OR (rn = 1 AND stored AND (s_c IS DISTINCT FROM customer_key OR s_d IS DISTINCT FROM date_key
         OR s_t IS DISTINCT FROM datetime_utc OR s_p IS DISTINCT FROM product_key
         OR s_a IS DISTINCT FROM amount))
     OR (rn > 1 AND (p_c IS DISTINCT FROM customer_key OR p_d IS DISTINCT FROM date_key
         OR p_t IS DISTINCT FROM datetime_utc OR p_p IS DISTINCT FROM product_key
         OR p_a IS DISTINCT FROM amount))
),
changes AS (
  SELECT * FROM c_audit UNION ALL SELECT * FROM d_audit
  UNION ALL SELECT * FROM p_audit UNION ALL SELECT * FROM f_audit
)"""


INCREMENTAL = _ctes("dw_customer", "dw_product", "dw_date", "dw_order")
INITIAL = _ctes(EMPTY_CUSTOMER, EMPTY_PRODUCT, EMPTY_DATE, EMPTY_FACT)

_CUSTOMER_COLS = "customer_key, customer_id, full_name, address_line1, city, postal_code, state_province"
_FACT_COLS = "order_number, customer_key, date_key, datetime_utc, product_key, amount"

INCREMENTAL_LOAD_CUSTOMERS = INCREMENTAL + f"\nSELECT {_CUSTOMER_COLS} FROM c_final"
INCREMENTAL_LOAD_PRODUCTS = INCREMENTAL + "\nSELECT product_key, product_id, description, price FROM p_final"
INCREMENTAL_LOAD_DATES = INCREMENTAL + "\nSELECT * FROM d_final"
INCREMENTAL_LOAD_FACT = INCREMENTAL + f"\nSELECT {_FACT_COLS} FROM f_final"
# Audit rows compare on their content; sequence numbers and load time are not stated.
INCREMENTAL_LOAD_AUDIT_CHANGES = INCREMENTAL + "\nSELECT * FROM changes"

FACT_AS_OF_BATCH = (_ctes("dw_customer", "dw_product", "dw_date", "dw_order", ACCEPTED_UP_TO_MEDIAN)
                    + f"\nSELECT {_FACT_COLS} FROM f_final")

LOAD_WAREHOUSE_CUSTOMERS = INITIAL + f"\nSELECT {_CUSTOMER_COLS} FROM c_final"
LOAD_WAREHOUSE_PRODUCTS = INITIAL + "\nSELECT product_key, product_id, description, price FROM p_final"
LOAD_WAREHOUSE_DATES = INITIAL + "\nSELECT * FROM d_final"
LOAD_WAREHOUSE_FACT = INITIAL + f"\nSELECT {_FACT_COLS} FROM f_final"
LOAD_WAREHOUSE_AUDIT_CHANGES = INITIAL + "\nSELECT * FROM changes"
LOAD_CHANGE_COUNTS = INITIAL + """
SELECT table_name, change_type, count(*) AS changes FROM changes GROUP BY table_name, change_type"""

LOAD_THEN_STAR_REPORT = INCREMENTAL + """
SELECT d.year, d.month_name, f.datetime_utc, f.order_number, f.amount AS order_amount,
       c.full_name, c.address_line1, c.city, c.state_province, c.postal_code,
       p.product_id, p.description, p.price AS product_price
FROM f_final f JOIN c_final c ON c.customer_key = f.customer_key
JOIN d_final d ON d.date_key = f.date_key
JOIN p_final p ON p.product_key = f.product_key"""

# Each landing file is a batch, numbered by its first arrival.
LANDED_FILES = f"""
landed AS ({STAGE_RAW_LINES}),
files AS (SELECT file_name, row_number() OVER (ORDER BY min(received_at), file_name) AS batch_id
          FROM raw_change_lines GROUP BY file_name),
accepted AS (SELECT f.batch_id, l.* FROM landed l JOIN files f ON f.file_name = l.file_name)"""
LOAD_LANDING_FILES = _ctes("dw_customer", "dw_product", "dw_date", "dw_order", LANDED_FILES) + f"\nSELECT {_FACT_COLS} FROM f_final"

CLEAR_APPLIED_BATCHES = f"SELECT * FROM order_changes WHERE batch_id IN (SELECT batch_id FROM ({REJECTED_BATCHES}))"

# Rows of batches that arrive in several appends, up to the append that closes them.
_IN_TIME = """
closing AS (SELECT batch_id, min(append_id) AS close_append FROM change_appends WHERE closes_batch GROUP BY batch_id),
in_time AS (SELECT a.*, c.close_append FROM change_appends a JOIN closing c ON c.batch_id = a.batch_id
            WHERE a.append_id <= c.close_append)"""
_REJECTED_SPLIT = REJECTED_BATCHES.replace("order_changes", "in_time")
# Applied batches are numbered in the order in which they closed.
APPLIED_APPENDS = f"""{_IN_TIME},
accepted AS (SELECT * REPLACE (dense_rank() OVER (ORDER BY close_append, batch_id) AS batch_id) FROM in_time
             WHERE batch_id NOT IN (SELECT batch_id FROM ({_REJECTED_SPLIT})))"""
STREAM_SPLIT_BATCHES = _ctes("dw_customer", "dw_product", "dw_date", "dw_order", APPLIED_APPENDS) + f"\nSELECT {_FACT_COLS} FROM f_final"

SPLIT_BATCH_STATUS = f"""
WITH {_IN_TIME},
rejected AS ({_REJECTED_SPLIT}),
rows AS (
  SELECT a.batch_id, any_value(c.close_append) AS close_append, count(DISTINCT append_id) AS appends,
         count(*) FILTER (append_id <= close_append) AS in_time, count(*) FILTER (append_id > close_append) AS late_rows
  FROM change_appends a LEFT JOIN closing c ON c.batch_id = a.batch_id GROUP BY a.batch_id
),
judged AS (
  SELECT *, CASE WHEN close_append IS NULL THEN 'pending' WHEN batch_id IN (SELECT batch_id FROM rejected) THEN 'rejected'
                 ELSE 'applied' END AS status FROM rows
)
SELECT batch_id, status, appends, CASE WHEN status = 'applied' THEN in_time ELSE 0 END AS loaded_rows, late_rows,
       CASE WHEN status = 'applied' THEN row_number() OVER (PARTITION BY status ORDER BY close_append, batch_id) END AS load_order
FROM judged"""
