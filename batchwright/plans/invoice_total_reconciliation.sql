-- Invoices whose stated total differs from the rounded sum of their distinct lines.
SELECT * FROM (
  SELECT invoice_id, count(*) AS lines, round(sum(line_total), 2) AS line_sum,
    min(invoice_total) AS stated_min, max(invoice_total) AS stated_max
  FROM (SELECT DISTINCT * FROM transactions) GROUP BY invoice_id)
WHERE abs(stated_min - line_sum) > 0.005 OR abs(stated_max - line_sum) > 0.005
