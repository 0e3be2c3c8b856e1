-- Values of four reference columns holding at least 1% of all transactions rows.
WITH n AS (SELECT count(*) AS n FROM transactions),
c AS (
  SELECT 'customer_id' AS column_name, customer_id AS value, count(*) AS rows FROM transactions WHERE customer_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'product_id', product_id, count(*) FROM transactions WHERE product_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'store_id', store_id, count(*) FROM transactions WHERE store_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'employee_id', employee_id, count(*) FROM transactions WHERE employee_id IS NOT NULL GROUP BY 2
)
SELECT column_name, value, rows, rows / n.n AS share FROM c, n WHERE rows >= 0.01 * n.n
