-- Each customer email beside it with placeholder words made NULL.
SELECT customer_id, email AS raw, CASE WHEN lower(email) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE email END AS cleaned FROM customers
