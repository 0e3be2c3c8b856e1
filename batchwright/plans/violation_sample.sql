-- First 100 failures of each transactions range rule, by invoice_id, line, then value.
SELECT rule, invoice_id, line, value FROM (
  SELECT 'invoice_total_range' AS rule, invoice_id, line, CAST(invoice_total AS DOUBLE) AS value,
    row_number() OVER (ORDER BY invoice_id, line, CAST(invoice_total AS DOUBLE)) AS rn
  FROM transactions
  WHERE NOT (CAST(invoice_total AS DOUBLE) >= 0 AND CAST(invoice_total AS DOUBLE) <= 100000)
  UNION ALL
  SELECT 'quantity_range', invoice_id, line, CAST(quantity AS DOUBLE),
    row_number() OVER (ORDER BY invoice_id, line, CAST(quantity AS DOUBLE))
  FROM transactions
  WHERE NOT (CAST(quantity AS DOUBLE) >= 1 AND CAST(quantity AS DOUBLE) <= 100)
) WHERE rn <= 100
