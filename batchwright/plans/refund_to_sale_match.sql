-- Each distinct refund row with the latest sale of its customer and product at or before it.
WITH d AS (
  SELECT *, lower(trim(transaction_type, ' ')) AS kind FROM (SELECT DISTINCT * FROM transactions)
), r AS (SELECT row_number() OVER () AS rid, * FROM d WHERE kind = 'refund'),
s AS (SELECT * FROM d WHERE kind = 'sale'),
m AS (
  SELECT r.rid, s.invoice_id, s.line,
    row_number() OVER (PARTITION BY r.rid ORDER BY s.date DESC, s.invoice_id DESC, s.line DESC) AS rn
  FROM r JOIN s ON r.customer_id = s.customer_id AND r.product_id = s.product_id AND s.date <= r.date
)
SELECT r.invoice_id AS refund_invoice_id, r.line AS refund_line, m.invoice_id AS sale_invoice_id, m.line AS sale_line
FROM r LEFT JOIN m ON r.rid = m.rid AND m.rn = 1
