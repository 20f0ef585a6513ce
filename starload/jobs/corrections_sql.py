"""Reference SQL (DuckDB dialect) stating what the correction jobs return."""

from starload.jobs.feed_sql import STAGED_TIME
from starload.jobs.loads_sql import INCREMENTAL, LOAD_THEN_STAR_REPORT
from starload.jobs.reports_sql import STAR_REPORT

_ATTRIBUTES = ["year", "month_name", "datetime_utc", "order_amount", "full_name", "address_line1", "city", "state_province",
               "postal_code", "product_id", "description", "product_price"]

REFRESH_STAR_EXTRACT = f"""
SELECT coalesce(a.order_number, b.order_number) AS order_number,
       CASE WHEN b.order_number IS NULL THEN 'insert' WHEN a.order_number IS NULL THEN 'delete' ELSE 'update' END AS change,
       {", ".join(f"a.{c}" for c in _ATTRIBUTES)}
FROM ({STAR_REPORT}) b FULL JOIN ({LOAD_THEN_STAR_REPORT}) a ON a.order_number = b.order_number
WHERE a.order_number IS NULL OR b.order_number IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _ATTRIBUTES)}"""

FOLD_INCOMPLETE_VERSIONS = INCREMENTAL + """,
folded AS (
  SELECT 'customer' AS dimension, i.customer_key AS old_key, count(DISTINCT {'a': c.address_line1, 'p': c.postal_code})
           FILTER (c.customer_key IS NOT NULL) AS candidates, min(c.customer_key) AS new_key
  FROM c_final i LEFT JOIN c_final c ON c.customer_id = i.customer_id AND c.customer_key <> 0
       AND c.address_line1 IS NOT NULL AND c.postal_code IS NOT NULL
       AND coalesce(c.address_line1 = i.address_line1, true) AND coalesce(c.postal_code = i.postal_code, true)
  WHERE i.customer_key <> 0 AND i.customer_id IS NOT NULL AND (i.address_line1 IS NULL OR i.postal_code IS NULL)
  GROUP BY i.customer_key
  UNION ALL
  SELECT 'product', i.product_key, count(DISTINCT c.price), min(c.product_key)
  FROM p_final i LEFT JOIN p_final c ON c.product_id = i.product_id AND c.product_key <> 0 AND c.price IS NOT NULL
  WHERE i.product_key <> 0 AND i.product_id IS NOT NULL AND i.price IS NULL
  GROUP BY i.product_key
)
SELECT dimension, old_key, candidates, CASE WHEN candidates = 1 THEN new_key END AS new_key,
       (SELECT count(*) FROM f_final f WHERE old_key = CASE dimension WHEN 'customer' THEN f.customer_key ELSE f.product_key END) AS orders
FROM folded"""

LOAD_PRODUCT_BRIDGE = f"""
WITH c AS (SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS customer_key FROM customer),
p AS (SELECT p_partkey, row_number() OVER (ORDER BY p_partkey) AS product_key FROM part),
dated AS (SELECT *, CAST({STAGED_TIME.format(ts="o_orderdate")} AS DATE) AS date FROM orders),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS date_key FROM (SELECT DISTINCT date FROM dated WHERE date IS NOT NULL)),
items AS (
  SELECT l_orderkey, coalesce(p.product_key, 0) AS product_key, count(*) AS lines, sum(coalesce(l_quantity, 0)) AS quantity,
         sum(coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0))) AS amount
  FROM lineitem LEFT JOIN p ON p.p_partkey = l_partkey GROUP BY ALL
)
SELECT coalesce(o_orderkey, l_orderkey) AS order_number, coalesce(product_key, 0) AS product_key, coalesce(customer_key, 0) AS customer_key,
       coalesce(date_key, 0) AS date_key, coalesce(lines, 0) AS lines, coalesce(quantity, 0) AS quantity, coalesce(amount, 0) AS amount
FROM dated FULL JOIN items ON l_orderkey = o_orderkey LEFT JOIN c ON c_custkey = o_custkey LEFT JOIN d ON d.date = dated.date"""
