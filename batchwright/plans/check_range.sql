-- Rows outside each transactions range rule (value read as double; NULL passes, NaN fails).
SELECT 'transactions' AS table_name, 'invoice_total' AS column_name, 0.0::DOUBLE AS lower, 100000.0::DOUBLE AS upper,
  count(*) FILTER (WHERE NOT (CAST(invoice_total AS DOUBLE) >= 0 AND CAST(invoice_total AS DOUBLE) <= 100000)) AS violations
FROM transactions
UNION ALL
SELECT 'transactions', 'quantity', 1.0, 100.0,
  count(*) FILTER (WHERE NOT (CAST(quantity AS DOUBLE) >= 1 AND CAST(quantity AS DOUBLE) <= 100))
FROM transactions
