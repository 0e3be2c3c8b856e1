-- Per-customer invoices, units bought and returned, first and last sale time.
WITH c AS (
  SELECT *, lower(trim(transaction_type, ' ')) AS kind FROM (SELECT DISTINCT * FROM transactions)
  WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
)
SELECT customer_id, count(DISTINCT invoice_id) AS invoices,
  CAST(coalesce(sum(quantity) FILTER (WHERE kind = 'sale'), 0) AS BIGINT) AS units_bought,
  CAST(-coalesce(sum(quantity) FILTER (WHERE kind = 'refund'), 0) AS BIGINT) AS units_returned,
  min(date) FILTER (WHERE kind = 'sale') AS first_purchase,
  max(date) FILTER (WHERE kind = 'sale') AS last_purchase
FROM c GROUP BY customer_id
