-- Invoices by number of distinct line numbers, with their share of all invoices.
WITH s AS (SELECT invoice_id, count(DISTINCT line) AS lines FROM transactions GROUP BY invoice_id),
d AS (SELECT lines, count(*) AS invoices FROM s GROUP BY lines)
SELECT lines, invoices, invoices / sum(invoices) OVER () AS share FROM d
