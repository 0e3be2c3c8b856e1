-- The first 20 repeated keys of transactions and of discounts in key order (NULL parts first).
SELECT * FROM (
  SELECT 'transactions' AS table_name, [invoice_id, CAST(line AS VARCHAR)] AS key_values, count(*) AS rows
  FROM transactions GROUP BY invoice_id, line HAVING count(*) > 1
  ORDER BY invoice_id NULLS FIRST, line NULLS FIRST LIMIT 20)
UNION ALL
SELECT * FROM (
  SELECT 'discounts', [strftime(start, '%Y-%m-%d'), strftime("end", '%Y-%m-%d'), category, sub_category], count(*)
  FROM discounts GROUP BY start, "end", category, sub_category HAVING count(*) > 1
  ORDER BY start NULLS FIRST, "end" NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST LIMIT 20)
