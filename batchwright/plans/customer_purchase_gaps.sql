-- Each customer's previous invoice and the UTC days since it.
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM transactions)
  WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
), i AS (SELECT customer_id, invoice_id, min(date) AS t FROM c GROUP BY 1, 2),
o AS (
  SELECT customer_id, invoice_id, t,
    lag(invoice_id) OVER (PARTITION BY customer_id ORDER BY t, invoice_id) AS previous_invoice_id,
    lag(t) OVER (PARTITION BY customer_id ORDER BY t, invoice_id) AS prev_t
  FROM i
)
SELECT customer_id, invoice_id, previous_invoice_id,
  CAST(date_diff('day', CAST(timezone('UTC', prev_t) AS DATE), CAST(timezone('UTC', t) AS DATE)) AS INTEGER) AS gap_days
FROM o
