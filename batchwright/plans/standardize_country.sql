-- Each customer country beside its translated form.
SELECT customer_id, country AS raw, CASE country WHEN 'Deutschland' THEN 'Germany' WHEN 'España' THEN 'Spain' WHEN '中国' THEN 'China' ELSE country END AS cleaned FROM customers
