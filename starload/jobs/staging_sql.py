"""Reference SQL (DuckDB dialect) for staging landing lines."""

_TRIM = "nullif(regexp_replace({c}, '^ +| +$', '', 'g'), '')"
_BLANK = "CASE WHEN regexp_matches({c}, '^ *$') THEN NULL ELSE {c} END"

PARSED = f"""
WITH lines AS (
  SELECT * FROM raw_change_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at) = 1
),
t AS (
  SELECT file_name, line_no, received_at,
         {_TRIM.format(c='customer_id')} AS t_customer_id,
         {_TRIM.format(c='order_number')} AS t_order_number,
         {_TRIM.format(c='product_id')} AS t_product_id,
         {_TRIM.format(c='order_amount')} AS t_order_amount,
         {_TRIM.format(c='product_price')} AS t_product_price,
         {_TRIM.format(c='order_datetime_utc')} AS t_time,
         {_BLANK.format(c='customer_full_name')} AS customer_full_name,
         {_BLANK.format(c='customer_address_line1')} AS customer_address_line1,
         {_BLANK.format(c='customer_city')} AS customer_city,
         {_BLANK.format(c='customer_postal_code')} AS customer_postal_code,
         {_BLANK.format(c='customer_state_province')} AS customer_state_province,
         {_BLANK.format(c='product_description')} AS product_description
  FROM lines
),
c AS (
  SELECT *,
    CASE WHEN regexp_matches(t_customer_id, '^-?[0-9]+$') THEN TRY_CAST(t_customer_id AS BIGINT) END AS customer_id,
    CASE WHEN regexp_matches(t_order_number, '^-?[0-9]+$') THEN TRY_CAST(t_order_number AS BIGINT) END AS order_number,
    CASE WHEN regexp_matches(t_product_id, '^-?[0-9]+$') THEN TRY_CAST(t_product_id AS BIGINT) END AS product_id,
    CASE WHEN regexp_matches(t_order_amount, '^-?[0-9]+(\\.[0-9]{{1,4}})?$')
         THEN TRY_CAST(t_order_amount AS DECIMAL(19,4)) END AS order_amount,
    CASE WHEN regexp_matches(t_product_price, '^-?[0-9]+(\\.[0-9]{{1,4}})?$')
         THEN TRY_CAST(t_product_price AS DECIMAL(19,4)) END AS product_price,
    CASE WHEN regexp_matches(t_time, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN try_strptime(t_time, '%m-%d-%Y %H:%M:%S') END AS ts0
  FROM t
),
r AS (
  SELECT *,
    CASE WHEN ts0 BETWEEN TIMESTAMP '1900-01-01 00:00:00' AND TIMESTAMP '2079-06-06 23:59:29'
         THEN ts0 END AS ts
  FROM c
),
f AS (
  SELECT file_name, line_no, customer_id, customer_full_name, customer_address_line1, customer_city,
         customer_postal_code, customer_state_province, order_number,
         date_trunc('minute', ts + to_microseconds(30001000)) AS order_datetime_utc,
         order_amount, product_id, product_description, product_price, received_at,
         t_order_number IS NULL AS missing_order,
         (t_customer_id IS NOT NULL AND customer_id IS NULL)
           OR (t_order_number IS NOT NULL AND order_number IS NULL)
           OR (t_product_id IS NOT NULL AND product_id IS NULL)
           OR (t_order_amount IS NOT NULL AND order_amount IS NULL)
           OR (t_product_price IS NOT NULL AND product_price IS NULL) AS bad_number,
         t_time IS NOT NULL AND ts IS NULL AS bad_time,
         coalesce(length(customer_full_name) > 64, false) OR coalesce(length(customer_address_line1) > 32, false)
           OR coalesce(length(customer_city) > 32, false) OR coalesce(length(customer_postal_code) > 16, false)
           OR coalesce(length(customer_state_province) > 32, false)
           OR coalesce(length(product_description) > 64, false) AS too_wide,
         order_number IS NOT NULL AND count(*) OVER (PARTITION BY file_name, order_number) > 1
           AS repeated_order
  FROM r
)"""

STAGE_RAW_LINES = PARSED + """
SELECT file_name, line_no, customer_id, customer_full_name, customer_address_line1, customer_city,
       customer_postal_code, customer_state_province, order_number, order_datetime_utc,
       order_amount, product_id, product_description, product_price, received_at
FROM f WHERE NOT (missing_order OR bad_number OR bad_time OR too_wide OR repeated_order)
"""

QUARANTINE_RAW_LINES = PARSED + """
SELECT file_name, line_no,
       list_concat(CASE WHEN missing_order THEN ['missing_order'] ELSE [] END,
                   CASE WHEN bad_number THEN ['bad_number'] ELSE [] END,
                   CASE WHEN bad_time THEN ['bad_time'] ELSE [] END,
                   CASE WHEN too_wide THEN ['too_wide'] ELSE [] END,
                   CASE WHEN repeated_order THEN ['repeated_order'] ELSE [] END) AS reasons
FROM f WHERE missing_order OR bad_number OR bad_time OR too_wide OR repeated_order
"""

RAW_FILE_SUMMARY = PARSED + """,
copies AS (SELECT file_name, line_no, count(*) AS n FROM raw_change_lines GROUP BY file_name, line_no)
SELECT c.file_name, CAST(sum(c.n) AS BIGINT) AS rows, count(*) AS distinct_lines,
       CAST(max(c.n) AS BIGINT) AS deliveries,
       (SELECT count(*) FROM f WHERE f.file_name = c.file_name
          AND NOT (missing_order OR bad_number OR bad_time OR too_wide OR repeated_order)) AS staged_lines,
       (SELECT count(*) FROM f WHERE f.file_name = c.file_name
          AND (missing_order OR bad_number OR bad_time OR too_wide OR repeated_order)) AS quarantined_lines
FROM copies c GROUP BY c.file_name
"""
