-- Each line with the largest rate and number of campaigns active on its UTC day for its product.
WITH p AS (
  SELECT DISTINCT product_id, lower(trim(category, ' ')) AS cat, lower(trim(sub_category, ' ')) AS sub FROM products
), l AS (
  SELECT row_number() OVER () AS rid, invoice_id, line, discount, product_id, CAST(timezone('UTC', date) AS DATE) AS day
  FROM transactions
), m AS (
  SELECT l.rid, d.discont FROM l JOIN discounts d ON l.day BETWEEN d.start AND d."end"
  WHERE (d.category IS NULL AND d.sub_category IS NULL)
     OR EXISTS (SELECT 1 FROM p WHERE p.product_id = l.product_id
                AND p.cat = lower(trim(d.category, ' ')) AND p.sub = lower(trim(d.sub_category, ' ')))
)
SELECT l.invoice_id, l.line, l.discount, max(m.discont) AS campaign_rate, count(m.discont) AS campaigns
FROM l LEFT JOIN m ON l.rid = m.rid GROUP BY l.rid, l.invoice_id, l.line, l.discount
