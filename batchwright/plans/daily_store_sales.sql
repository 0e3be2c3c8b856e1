-- Daily sales, refunds and net per store over distinct sale/refund lines (UTC days).
WITH c AS (
  SELECT *, lower(trim(transaction_type, ' ')) AS kind FROM (SELECT DISTINCT * FROM transactions)
  WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
)
SELECT store_id, CAST(timezone('UTC', date) AS DATE) AS day,
  count(*) FILTER (WHERE kind = 'sale') AS sale_lines,
  count(*) FILTER (WHERE kind = 'refund') AS refund_lines,
  coalesce(sum(line_total) FILTER (WHERE kind = 'sale'), 0) AS gross,
  coalesce(sum(line_total) FILTER (WHERE kind = 'refund'), 0) AS refunds,
  coalesce(sum(line_total) FILTER (WHERE kind = 'sale'), 0)
    + coalesce(sum(line_total) FILTER (WHERE kind = 'refund'), 0) AS net,
  count(DISTINCT invoice_id) AS invoices
FROM c GROUP BY 1, 2
