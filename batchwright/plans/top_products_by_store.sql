-- Products of each store ranked by units sold on sale lines; rank <= 10, ties kept.
WITH s AS (
  SELECT * FROM (SELECT DISTINCT * FROM transactions) WHERE lower(trim(transaction_type, ' ')) = 'sale'
), u AS (SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM s GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY store_id ORDER BY units DESC) AS INTEGER) AS rank FROM u)
SELECT store_id, product_id, units, rank FROM r WHERE rank <= 10
