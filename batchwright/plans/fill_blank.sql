-- Each product colour beside it with NULL, empty or spaces-only made 'Unknown'.
SELECT product_id, color AS raw, CASE WHEN color IS NULL OR trim(color, ' ') = '' THEN 'Unknown' ELSE color END AS cleaned FROM products
