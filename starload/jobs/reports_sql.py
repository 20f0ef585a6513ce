"""Reference SQL (DuckDB dialect) for the reports and integrity checks over
the existing warehouse tables."""

STAR_REPORT = """
SELECT d.year, d.month_name, f.datetime_utc, f.order_number, f.amount AS order_amount,
       c.full_name, c.address_line1, c.city, c.state_province, c.postal_code,
       p.product_id, p.description, p.price AS product_price
FROM dw_order f JOIN dw_customer c ON c.customer_key = f.customer_key
JOIN dw_date d ON d.date_key = f.date_key
JOIN dw_product p ON p.product_key = f.product_key
"""

AUDIT_REPORT = "SELECT * FROM dw_audit"

MONTHLY_ORDER_TOTALS = """
SELECT CASE WHEN f.date_key <> 0 THEN d.year END AS year,
       CASE WHEN f.date_key <> 0 THEN d.month END AS month,
       count(*) AS orders, CAST(sum(f.amount) AS DECIMAL(29,4)) AS total_amount
FROM dw_order f LEFT JOIN dw_date d ON d.date_key = f.date_key
GROUP BY 1, 2
"""

UNKNOWN_MEMBER_FACTS = """
SELECT 'customer' AS dimension, count(*) FILTER (WHERE customer_key = 0) AS facts,
       CAST(coalesce(sum(amount) FILTER (WHERE customer_key = 0), 0) AS DECIMAL(29,4)) AS total_amount
FROM dw_order
UNION ALL
SELECT 'date', count(*) FILTER (WHERE date_key = 0),
       CAST(coalesce(sum(amount) FILTER (WHERE date_key = 0), 0) AS DECIMAL(29,4)) FROM dw_order
UNION ALL
SELECT 'product', count(*) FILTER (WHERE product_key = 0),
       CAST(coalesce(sum(amount) FILTER (WHERE product_key = 0), 0) AS DECIMAL(29,4)) FROM dw_order
"""

AUDIT_SUMMARY = """
SELECT table_name, change_type, CAST(audit_time AS DATE) AS audit_date, count(*) AS changes
FROM dw_audit GROUP BY 1, 2, 3
"""

CUSTOMER_VERSION_HISTORY = """
SELECT c.customer_key, c.customer_id, c.address_line1, c.postal_code, c.full_name,
       CASE WHEN c.customer_id IS NULL THEN 1
            ELSE (SELECT count(*) FROM dw_customer v WHERE v.customer_id = c.customer_id) END AS versions,
       (SELECT count(*) FROM dw_order f WHERE f.customer_key = c.customer_key) AS fact_rows
FROM dw_customer c WHERE c.customer_key <> 0
"""

PRODUCT_PRICE_HISTORY = """
SELECT p.product_key, p.product_id, p.price, p.description,
       CASE WHEN p.product_id IS NULL THEN 1
            ELSE (SELECT count(*) FROM dw_product v WHERE v.product_id = p.product_id) END AS versions,
       (SELECT count(*) FROM dw_order f WHERE f.product_key = p.product_key) AS fact_rows,
       CAST(coalesce((SELECT sum(amount) FROM dw_order f WHERE f.product_key = p.product_key), 0)
            AS DECIMAL(29,4)) AS total_amount
FROM dw_product p WHERE p.product_key <> 0
"""

ORDER_CHANGE_HISTORY = """
SELECT CAST(regexp_extract(row_data, '^<OrderNumber>(-?[0-9]+)</OrderNumber>$', 1) AS BIGINT)
         AS order_number,
       count(*) FILTER (WHERE change_type = 'Type 2 (Add Row)') AS inserts,
       count(*) FILTER (WHERE change_type = 'Type 1 (Overwrite)') AS overwrites,
       min(audit_time) AS first_time, max(audit_time) AS last_time
FROM dw_audit
WHERE table_name = 'FactOrder' AND regexp_matches(row_data, '^<OrderNumber>-?[0-9]+</OrderNumber>$')
GROUP BY 1
"""

PARSE_AUDIT_PAYLOADS = """
WITH parts AS (
  SELECT audit_seq,
         regexp_extract(row_data, '^<([A-Za-z]+)>([^<]*)</([A-Za-z]+)>$', ['open', 'v', 'close']) AS m,
         regexp_matches(row_data, '^<([A-Za-z]+)>([^<]*)</([A-Za-z]+)>$') AS shaped
  FROM dw_audit
)
SELECT audit_seq,
       CASE WHEN shaped AND m.open = m.close THEN m.open END AS tag,
       CASE WHEN shaped AND m.open = m.close THEN m.v END AS business_key,
       coalesce(shaped AND m.open = m.close, false) AS well_formed
FROM parts
"""

UNUSED_DIMENSION_MEMBERS = """
SELECT 'customer' AS dimension, customer_key AS row_key FROM dw_customer c
WHERE customer_key <> 0 AND NOT EXISTS (SELECT 1 FROM dw_order f WHERE f.customer_key = c.customer_key)
UNION ALL
SELECT 'product', product_key FROM dw_product p
WHERE product_key <> 0 AND NOT EXISTS (SELECT 1 FROM dw_order f WHERE f.product_key = p.product_key)
UNION ALL
SELECT 'date', date_key FROM dw_date d
WHERE date_key <> 0 AND NOT EXISTS (SELECT 1 FROM dw_order f WHERE f.date_key = d.date_key)
"""

CHECK_FACT_PRIMARY_KEY = """
SELECT order_number, count(*) AS occurrences FROM dw_order
GROUP BY order_number HAVING order_number IS NULL OR count(*) > 1
"""

CHECK_DIM_PRIMARY_KEYS = """
SELECT 'dw_customer' AS table_name, customer_key AS key, count(*) AS occurrences FROM dw_customer
GROUP BY customer_key HAVING customer_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'dw_product', product_key, count(*) FROM dw_product
GROUP BY product_key HAVING product_key IS NULL OR count(*) > 1
UNION ALL
SELECT 'dw_date', date_key, count(*) FROM dw_date
GROUP BY date_key HAVING date_key IS NULL OR count(*) > 1
"""

CHECK_CUSTOMER_VERSION_KEYS = """
SELECT customer_id, address_line1, postal_code, count(*) AS occurrences,
       list_sort(list(customer_key)) AS keys
FROM dw_customer GROUP BY customer_id, address_line1, postal_code HAVING count(*) > 1
"""

CHECK_PRODUCT_VERSION_KEYS = """
SELECT product_id, price, count(*) AS occurrences, list_sort(list(product_key)) AS keys
FROM dw_product GROUP BY product_id, price HAVING count(*) > 1
"""

CHECK_DATE_KEYS = """
SELECT date_key, date, 'repeated_date' AS rule FROM dw_date d
WHERE date IS NOT NULL AND (SELECT count(*) FROM dw_date e WHERE e.date = d.date) > 1
UNION ALL
SELECT date_key, date, 'wrong_parts' FROM dw_date
WHERE date IS NOT NULL AND (month IS DISTINCT FROM month(date)
   OR month_name IS DISTINCT FROM monthname(date) OR quarter IS DISTINCT FROM quarter(date)
   OR year IS DISTINCT FROM year(date))
"""

CHECK_FACT_FOREIGN_KEYS = """
SELECT order_number, 'customer' AS dimension, customer_key AS missing_key FROM dw_order f
WHERE NOT EXISTS (SELECT 1 FROM dw_customer c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT order_number, 'date', date_key FROM dw_order f
WHERE NOT EXISTS (SELECT 1 FROM dw_date d WHERE d.date_key = f.date_key)
UNION ALL
SELECT order_number, 'product', product_key FROM dw_order f
WHERE NOT EXISTS (SELECT 1 FROM dw_product p WHERE p.product_key = f.product_key)
"""

CHECK_WAREHOUSE_NOT_NULL = """
SELECT * FROM (
  SELECT 'dw_customer' AS table_name, 'customer_key' AS column_name,
         count(*) FILTER (WHERE customer_key IS NULL) AS null_rows FROM dw_customer
  UNION ALL SELECT 'dw_product', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM dw_product
  UNION ALL SELECT 'dw_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dw_date
  UNION ALL SELECT 'dw_order', 'order_number', count(*) FILTER (WHERE order_number IS NULL) FROM dw_order
  UNION ALL SELECT 'dw_order', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM dw_order
  UNION ALL SELECT 'dw_order', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dw_order
  UNION ALL SELECT 'dw_order', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM dw_order
  UNION ALL SELECT 'dw_order', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM dw_order
  UNION ALL SELECT 'dw_audit', 'audit_seq', count(*) FILTER (WHERE audit_seq IS NULL) FROM dw_audit
  UNION ALL SELECT 'dw_audit', 'audit_time', count(*) FILTER (WHERE audit_time IS NULL) FROM dw_audit
) WHERE null_rows > 0
"""

CHECK_WAREHOUSE_DOMAINS = """
SELECT * FROM (
  SELECT 'dw_customer' AS table_name, 'full_name' AS column_name, 'too_wide' AS rule,
         count(*) FILTER (WHERE length(full_name) > 64) AS violations FROM dw_customer
  UNION ALL SELECT 'dw_customer', 'address_line1', 'too_wide',
         count(*) FILTER (WHERE length(address_line1) > 32) FROM dw_customer
  UNION ALL SELECT 'dw_customer', 'city', 'too_wide',
         count(*) FILTER (WHERE length(city) > 32) FROM dw_customer
  UNION ALL SELECT 'dw_customer', 'postal_code', 'too_wide',
         count(*) FILTER (WHERE length(postal_code) > 16) FROM dw_customer
  UNION ALL SELECT 'dw_customer', 'state_province', 'too_wide',
         count(*) FILTER (WHERE length(state_province) > 32) FROM dw_customer
  UNION ALL SELECT 'dw_product', 'description', 'too_wide',
         count(*) FILTER (WHERE length(description) > 64) FROM dw_product
  UNION ALL SELECT 'dw_product', 'price', 'out_of_range',
         count(*) FILTER (WHERE price < -922337203685477.5808 OR price > 922337203685477.5807)
         FROM dw_product
  UNION ALL SELECT 'dw_order', 'datetime_utc', 'out_of_range',
         count(*) FILTER (WHERE datetime_utc < TIMESTAMP '1900-01-01 00:00:00'
                          OR datetime_utc > TIMESTAMP '2079-06-06 23:59:00'
                          OR datetime_utc <> date_trunc('minute', datetime_utc)) FROM dw_order
  UNION ALL SELECT 'dw_order', 'amount', 'out_of_range',
         count(*) FILTER (WHERE amount < -922337203685477.5808 OR amount > 922337203685477.5807)
         FROM dw_order
) WHERE violations > 0
"""

CHECK_UNKNOWN_MEMBERS = """
SELECT 'customer' AS dimension, count(*) FILTER (WHERE customer_key = 0) AS key0_rows,
       count(*) FILTER (WHERE customer_key = 0) = 1 AND count(*) FILTER (
         WHERE customer_key = 0 AND customer_id IS NULL AND full_name IS NULL
           AND address_line1 IS NULL AND city IS NULL AND postal_code IS NULL
           AND state_province IS NULL) = 1 AS key0_clean
FROM dw_customer
UNION ALL
SELECT 'product', count(*) FILTER (WHERE product_key = 0),
       count(*) FILTER (WHERE product_key = 0) = 1 AND count(*) FILTER (
         WHERE product_key = 0 AND product_id IS NULL AND description IS NULL AND price IS NULL) = 1
FROM dw_product
UNION ALL
SELECT 'date', count(*) FILTER (WHERE date_key = 0),
       count(*) FILTER (WHERE date_key = 0) = 1 AND count(*) FILTER (
         WHERE date_key = 0 AND date IS NULL AND month IS NULL AND month_name IS NULL
           AND quarter IS NULL AND year IS NULL) = 1
FROM dw_date
"""

CHECK_AUDIT_SEQUENCE = """
SELECT audit_seq, 'repeated_seq' AS rule FROM dw_audit a
WHERE audit_seq IS NULL OR (SELECT count(*) FROM dw_audit b WHERE b.audit_seq = a.audit_seq) > 1
UNION ALL
SELECT audit_seq, 'bad_change_type' FROM dw_audit
WHERE change_type IS NULL OR change_type NOT IN ('Type 2 (Add Row)', 'Type 1 (Overwrite)')
UNION ALL
SELECT audit_seq, 'bad_table_name' FROM dw_audit
WHERE table_name IS NULL OR table_name NOT IN ('DimCustomer', 'DimDate', 'DimProduct', 'FactOrder')
UNION ALL
SELECT audit_seq, 'bad_row_key' FROM dw_audit
WHERE (table_name IN ('DimCustomer', 'DimDate', 'DimProduct') AND row_key IS NULL)
   OR (table_name = 'FactOrder' AND row_key IS NOT NULL)
UNION ALL
SELECT audit_seq, 'bad_row_data' FROM dw_audit
WHERE NOT coalesce(
      (table_name = 'DimCustomer' AND regexp_matches(row_data, '^<CustomerID>-?[0-9]+</CustomerID>$'))
   OR (table_name = 'DimProduct' AND regexp_matches(row_data, '^<ProductID>-?[0-9]+</ProductID>$'))
   OR (table_name = 'FactOrder' AND regexp_matches(row_data, '^<OrderNumber>-?[0-9]+</OrderNumber>$'))
   OR (table_name = 'DimDate' AND regexp_matches(row_data, '^<Date>[0-9]{4}-[0-9]{2}-[0-9]{2}</Date>$')
       AND try_strptime(regexp_extract(row_data, '^<Date>(.*)</Date>$', 1), '%Y-%m-%d') IS NOT NULL),
   false)
"""

CHECK_AUDIT_COVERAGE = """
WITH inserts AS (SELECT * FROM dw_audit WHERE change_type = 'Type 2 (Add Row)')
SELECT 'DimCustomer' AS table_name, customer_key AS row_key, CAST(NULL AS BIGINT) AS order_number
FROM dw_customer c WHERE customer_key IS DISTINCT FROM 0 AND NOT EXISTS (
  SELECT 1 FROM inserts i WHERE i.table_name = 'DimCustomer' AND i.row_key = c.customer_key)
UNION ALL
SELECT 'DimProduct', product_key, NULL FROM dw_product p WHERE product_key IS DISTINCT FROM 0 AND NOT EXISTS (
  SELECT 1 FROM inserts i WHERE i.table_name = 'DimProduct' AND i.row_key = p.product_key)
UNION ALL
SELECT 'DimDate', date_key, NULL FROM dw_date d WHERE date_key IS DISTINCT FROM 0 AND NOT EXISTS (
  SELECT 1 FROM inserts i WHERE i.table_name = 'DimDate' AND i.row_key = d.date_key)
UNION ALL
SELECT 'FactOrder', NULL, order_number FROM dw_order f WHERE NOT EXISTS (
  SELECT 1 FROM inserts i WHERE i.table_name = 'FactOrder'
    AND i.row_data = '<OrderNumber>' || CAST(f.order_number AS VARCHAR) || '</OrderNumber>')
"""
