-- Units sold during each campaign and in as many days before it.
WITH sales AS (
    SELECT product_id, quantity, date::DATE AS day
    FROM (SELECT DISTINCT * FROM transactions) WHERE lower(trim(transaction_type, ' ')) = 'sale' AND date IS NOT NULL
), campaigns AS (
    SELECT DISTINCT start, "end", category, sub_category, ("end" - start + 1)::INTEGER AS window_days FROM discounts WHERE "end" >= start
), lines AS (
    SELECT c.*, s.day, s.quantity FROM campaigns c LEFT JOIN sales s
      ON s.day BETWEEN c.start - c.window_days AND c."end"
     AND ((c.category IS NULL AND c.sub_category IS NULL) OR EXISTS (
            SELECT 1 FROM products p WHERE p.product_id = s.product_id
              AND lower(trim(p.category, ' ')) = lower(trim(c.category, ' '))
              AND lower(trim(p.sub_category, ' ')) = lower(trim(c.sub_category, ' '))))
), totals AS (
    SELECT start, "end", category, sub_category, window_days,
           coalesce(sum(quantity) FILTER (day >= start), 0)::BIGINT AS units_during,
           coalesce(sum(quantity) FILTER (day < start), 0)::BIGINT AS units_before
    FROM lines GROUP BY ALL
)
SELECT *, CASE WHEN units_before <> 0 AND start - window_days >= (SELECT min(day) FROM sales) AND "end" <= (SELECT max(day) FROM sales)
               THEN units_during / units_before END AS uplift
FROM totals
