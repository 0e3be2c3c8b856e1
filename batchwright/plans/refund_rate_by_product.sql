-- Share of refund lines per product (NULL when it has no sale line).
WITH c AS (
  SELECT *, lower(trim(transaction_type, ' ')) AS kind FROM (SELECT DISTINCT * FROM transactions)
  WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
), a AS (
  SELECT product_id, count(*) FILTER (WHERE kind = 'sale') AS sale_lines,
    count(*) FILTER (WHERE kind = 'refund') AS refund_lines
  FROM c GROUP BY product_id
)
SELECT product_id, sale_lines, refund_lines,
  CASE WHEN sale_lines > 0 THEN refund_lines / sale_lines END AS refund_rate
FROM a
