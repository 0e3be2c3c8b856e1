-- Full transactions rows whose (invoice_id, line) occurs on more than one row.
SELECT t.* FROM transactions t
WHERE EXISTS (
  SELECT 1 FROM (SELECT invoice_id, line FROM transactions GROUP BY invoice_id, line HAVING count(*) > 1) d
  WHERE d.invoice_id IS NOT DISTINCT FROM t.invoice_id AND d.line IS NOT DISTINCT FROM t.line)
