"""Reference SQL (DuckDB dialect) for the jobs that merge the accepted feed,
taken as one change set, into the existing warehouse."""

from starload.jobs.feed_sql import ACCEPTED, STAGED_TIME


def _fold(expr: str, ignore_case: bool) -> str:
    return f"lower(rtrim({expr}))" if ignore_case else expr


def _customer_ctes(ignore_case: bool = False) -> str:
    def f(expr: str) -> str:
        return _fold(expr, ignore_case)

    return f"""
c_src AS (
  SELECT customer_id, {f('customer_address_line1')} AS k_addr, {f('customer_postal_code')} AS k_postal,
         min(customer_address_line1) AS address_line1, min(customer_postal_code) AS postal_code,
         min(customer_full_name) AS full_name, min(customer_city) AS city,
         min(customer_state_province) AS state_province, count(*) AS rows
  FROM accepted WHERE customer_id IS NOT NULL
  GROUP BY customer_id, {f('customer_address_line1')}, {f('customer_postal_code')}
),
c_match AS (
  SELECT s.*, d.customer_key AS d_key, d.address_line1 AS d_addr, d.postal_code AS d_postal,
         d.full_name AS d_name, d.city AS d_city, d.state_province AS d_state
  FROM c_src s LEFT JOIN dw_customer d ON d.customer_id = s.customer_id
       AND {f('d.address_line1')} IS NOT DISTINCT FROM s.k_addr
       AND {f('d.postal_code')} IS NOT DISTINCT FROM s.k_postal
),
c_new AS (
  SELECT (SELECT coalesce(max(customer_key), 0) FROM dw_customer) + row_number() OVER (
           ORDER BY customer_id NULLS FIRST, k_addr NULLS FIRST, k_postal NULLS FIRST) AS customer_key,
         * FROM c_match WHERE d_key IS NULL
)"""


def _product_ctes() -> str:
    return """
p_src AS (
  SELECT product_id, product_price AS price, min(product_description) AS description, count(*) AS rows
  FROM accepted WHERE product_id IS NOT NULL GROUP BY product_id, product_price
),
p_match AS (
  SELECT s.*, d.product_key AS d_key, d.description AS d_desc
  FROM p_src s LEFT JOIN dw_product d ON d.product_id = s.product_id
       AND d.price IS NOT DISTINCT FROM s.price
),
p_new AS (
  SELECT (SELECT coalesce(max(product_key), 0) FROM dw_product) + row_number() OVER (
           ORDER BY product_id NULLS FIRST, price NULLS FIRST) AS product_key,
         * FROM p_match WHERE d_key IS NULL
)"""


def _date_ctes() -> str:
    st = STAGED_TIME.format(ts="order_datetime_utc")
    return f"""
d_new AS (
  SELECT DISTINCT CAST({st} AS DATE) AS date FROM accepted
  WHERE order_datetime_utc IS NOT NULL
    AND CAST({st} AS DATE) NOT IN (SELECT date FROM dw_date WHERE date IS NOT NULL)
),
d_final AS (
  SELECT date_key, date, month, month_name, quarter, year FROM dw_date
  UNION ALL
  SELECT (SELECT coalesce(max(date_key), 0) FROM dw_date) + row_number() OVER (ORDER BY date),
         date, CAST(month(date) AS INTEGER), monthname(date), CAST(quarter(date) AS INTEGER),
         CAST(year(date) AS INTEGER) FROM d_new
)"""


CUSTOMER_DIFFERS = ("(d_name IS DISTINCT FROM full_name OR d_city IS DISTINCT FROM city "
                    "OR d_state IS DISTINCT FROM state_province)")
CUSTOMER_DIFFERS_FOLDED = ("(lower(rtrim(d_name)) IS DISTINCT FROM lower(rtrim(full_name)) "
                           "OR lower(rtrim(d_city)) IS DISTINCT FROM lower(rtrim(city)) "
                           "OR lower(rtrim(d_state)) IS DISTINCT FROM lower(rtrim(state_province)))")
CUSTOMER_DIFFERS_LEGACY = "(d_name IS DISTINCT FROM full_name OR d_city IS DISTINCT FROM city)"


def _merged_customers(differs: str, ignore_case: bool = False) -> str:
    return f"""
WITH {ACCEPTED},{_customer_ctes(ignore_case)}
SELECT d.customer_key, d.customer_id,
       CASE WHEN w.customer_key IS NOT NULL THEN w.full_name ELSE d.full_name END AS full_name,
       d.address_line1,
       CASE WHEN w.customer_key IS NOT NULL THEN w.city ELSE d.city END AS city,
       d.postal_code,
       CASE WHEN w.customer_key IS NOT NULL THEN w.state_province ELSE d.state_province END AS state_province
FROM dw_customer d
LEFT JOIN (SELECT d_key AS customer_key, full_name, city, state_province FROM c_match
           WHERE d_key IS NOT NULL AND {differs}) w ON w.customer_key = d.customer_key
UNION ALL
SELECT customer_key, customer_id, full_name, address_line1, city, postal_code, state_province FROM c_new
"""


COLLAPSE_CUSTOMERS = f"""
WITH {ACCEPTED}
SELECT customer_id, customer_address_line1 AS address_line1, customer_postal_code AS postal_code,
       min(customer_full_name) AS full_name, min(customer_city) AS city,
       min(customer_state_province) AS state_province, count(*) AS rows
FROM accepted WHERE customer_id IS NOT NULL
GROUP BY customer_id, customer_address_line1, customer_postal_code
"""

COLLAPSE_PRODUCTS = f"""
WITH {ACCEPTED}
SELECT product_id, product_price AS price, min(product_description) AS description, count(*) AS rows
FROM accepted WHERE product_id IS NOT NULL GROUP BY product_id, product_price
"""

MERGE_DIM_CUSTOMER = _merged_customers(CUSTOMER_DIFFERS)
MERGE_DIM_CUSTOMER_LEGACY = _merged_customers(CUSTOMER_DIFFERS_LEGACY)
MERGE_DIM_CUSTOMER_CI = _merged_customers(CUSTOMER_DIFFERS_FOLDED, ignore_case=True)

MERGE_DIM_PRODUCT = f"""
WITH {ACCEPTED},{_product_ctes()}
SELECT d.product_key, d.product_id,
       CASE WHEN m.d_key IS NOT NULL THEN m.description ELSE d.description END AS description,
       d.price
FROM dw_product d LEFT JOIN p_match m ON m.d_key = d.product_key
UNION ALL
SELECT product_key, product_id, description, price FROM p_new
"""

MERGE_DIM_DATE = f"""
WITH {ACCEPTED},{_date_ctes()}
SELECT * FROM d_final
"""

CLASSIFY_CUSTOMER_CHANGES = f"""
WITH {ACCEPTED},{_customer_ctes()}
SELECT coalesce(m.d_key, n.customer_key) AS customer_key,
       CASE WHEN m.d_key IS NULL THEN 'insert'
            WHEN m.d_name IS DISTINCT FROM m.full_name OR m.d_city IS DISTINCT FROM m.city
              OR m.d_state IS DISTINCT FROM m.state_province THEN 'update'
            ELSE 'none' END AS action,
       m.customer_id, m.address_line1, m.postal_code, m.full_name, m.city, m.state_province,
       m.d_name AS old_full_name, m.d_city AS old_city, m.d_state AS old_state_province
FROM c_match m LEFT JOIN c_new n ON n.customer_id = m.customer_id
     AND n.k_addr IS NOT DISTINCT FROM m.k_addr AND n.k_postal IS NOT DISTINCT FROM m.k_postal
"""

CLASSIFY_PRODUCT_CHANGES = f"""
WITH {ACCEPTED},{_product_ctes()}
SELECT coalesce(m.d_key, n.product_key) AS product_key,
       CASE WHEN m.d_key IS NULL THEN 'insert'
            WHEN m.d_desc IS DISTINCT FROM m.description THEN 'update' ELSE 'none' END AS action,
       m.product_id, m.price, m.description, m.d_desc AS old_description
FROM p_match m LEFT JOIN p_new n ON n.product_id = m.product_id AND n.price IS NOT DISTINCT FROM m.price
"""

FILL_LATE_ATTRIBUTES = f"""
WITH {ACCEPTED},{_customer_ctes()},{_product_ctes()},
filled AS (
  SELECT 'customer' AS dimension, d_key AS row_key,
         list_concat(CASE WHEN d_name IS NULL AND full_name IS NOT NULL THEN ['full_name'] ELSE [] END,
                     CASE WHEN d_city IS NULL AND city IS NOT NULL THEN ['city'] ELSE [] END,
                     CASE WHEN d_state IS NULL AND state_province IS NOT NULL
                          THEN ['state_province'] ELSE [] END) AS filled
  FROM c_match WHERE d_key IS NOT NULL AND d_key <> 0
  UNION ALL
  SELECT 'product', d_key,
         CASE WHEN d_desc IS NULL AND description IS NOT NULL THEN ['description'] ELSE [] END
  FROM p_match WHERE d_key IS NOT NULL AND d_key <> 0
)
SELECT * FROM filled WHERE len(filled) > 0
"""


def _resolved() -> str:
    st = STAGED_TIME.format(ts="order_datetime_utc")
    return f"""
WITH {ACCEPTED},{_customer_ctes()},{_product_ctes()},{_date_ctes()},
c_keys AS (SELECT customer_key, customer_id, address_line1, postal_code FROM dw_customer
           UNION ALL SELECT customer_key, customer_id, address_line1, postal_code FROM c_new),
p_keys AS (SELECT product_key, product_id, price FROM dw_product
           UNION ALL SELECT product_key, product_id, price FROM p_new),
d_lookup AS (SELECT date, min(date_key) AS date_key FROM d_final WHERE date IS NOT NULL GROUP BY date),
net AS (SELECT *, {st} AS st FROM accepted WHERE order_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY batch_id DESC) = 1),
resolved AS (
  SELECT n.order_number,
         CASE WHEN n.customer_id IS NULL THEN 0 ELSE c.customer_key END AS customer_key,
         CASE WHEN n.st IS NULL THEN 0 ELSE coalesce(dl.date_key, 0) END AS date_key,
         n.st AS datetime_utc,
         CASE WHEN n.product_id IS NULL THEN 0 ELSE p.product_key END AS product_key,
         coalesce(n.order_amount, 0) AS amount
  FROM net n
  LEFT JOIN c_keys c ON c.customer_id = n.customer_id
       AND c.address_line1 IS NOT DISTINCT FROM n.customer_address_line1
       AND c.postal_code IS NOT DISTINCT FROM n.customer_postal_code
  LEFT JOIN p_keys p ON p.product_id = n.product_id AND p.price IS NOT DISTINCT FROM n.product_price
  LEFT JOIN d_lookup dl ON dl.date = CAST(n.st AS DATE)
)"""


RESOLVE_FACT_KEYS = _resolved() + "\nSELECT * FROM resolved"

CLASSIFY_FACT_CHANGES = _resolved() + """
SELECT r.order_number,
       CASE WHEN f.order_number IS NULL THEN 'insert'
            WHEN f.customer_key IS DISTINCT FROM r.customer_key OR f.date_key IS DISTINCT FROM r.date_key
              OR f.datetime_utc IS DISTINCT FROM r.datetime_utc
              OR f.product_key IS DISTINCT FROM r.product_key OR f.amount IS DISTINCT FROM r.amount
            THEN 'update' ELSE 'none' END AS action
FROM resolved r LEFT JOIN dw_order f ON f.order_number = r.order_number
"""

UPSERT_FACT = _resolved() + """
SELECT order_number, customer_key, date_key, datetime_utc, product_key, amount FROM dw_order f
WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.order_number = f.order_number)
UNION ALL SELECT * FROM resolved
"""

EARLY_ARRIVING_FACTS = _resolved() + """
SELECT order_number, customer_key = 0 AS unknown_customer, date_key = 0 AS unknown_date,
       product_key = 0 AS unknown_product
FROM resolved WHERE customer_key = 0 OR date_key = 0 OR product_key = 0
"""

REPAIR_LATE_FACTS = _resolved() + """
SELECT r.order_number, 'customer' AS dimension, r.customer_key AS new_key
FROM resolved r JOIN dw_order f ON f.order_number = r.order_number
WHERE f.customer_key = 0 AND r.customer_key <> 0
UNION ALL
SELECT r.order_number, 'date', r.date_key
FROM resolved r JOIN dw_order f ON f.order_number = r.order_number
WHERE f.date_key = 0 AND r.date_key <> 0
UNION ALL
SELECT r.order_number, 'product', r.product_key
FROM resolved r JOIN dw_order f ON f.order_number = r.order_number
WHERE f.product_key = 0 AND r.product_key <> 0
"""
