-- Monthly units and net per currency, category and sub-category (normalised from products).
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM transactions)
  WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
), p AS (
  SELECT product_id,
    min(CASE WHEN lower(trim(category, ' ')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL
             ELSE lower(trim(category, ' ')) END) AS category,
    min(CASE WHEN lower(trim(sub_category, ' ')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL
             ELSE lower(trim(sub_category, ' ')) END) AS sub_category
  FROM products GROUP BY product_id
)
SELECT strftime(timezone('UTC', c.date), '%Y-%m') AS month, c.currency, p.category, p.sub_category,
  CAST(sum(c.quantity) AS BIGINT) AS units, sum(c.line_total) AS net
FROM c LEFT JOIN p ON c.product_id = p.product_id
GROUP BY 1, 2, 3, 4
