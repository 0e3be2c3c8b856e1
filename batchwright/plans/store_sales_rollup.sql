-- Net sales and lines from store to city to country to currency, with subtotals.
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM transactions)
  WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
), j AS (SELECT c.currency, s.country, s.city, c.store_id, c.line_total FROM c JOIN stores s ON c.store_id = s.store_id)
SELECT currency, country, city, store_id, 4 AS level, sum(line_total) AS net, count(*) AS lines FROM j GROUP BY 1, 2, 3, 4
UNION ALL SELECT currency, country, city, NULL, 3, sum(line_total), count(*) FROM j GROUP BY 1, 2, 3
UNION ALL SELECT currency, country, NULL, NULL, 2, sum(line_total), count(*) FROM j GROUP BY 1, 2
UNION ALL SELECT currency, NULL, NULL, NULL, 1, sum(line_total), count(*) FROM j GROUP BY 1
