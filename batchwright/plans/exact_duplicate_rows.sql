-- Per table: rows, distinct rows, repeated rows and groups of exact repeats.
SELECT 'customers' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id, name, email, telephone, city, country, gender, date_of_birth, job_title)
UNION ALL
SELECT 'products' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM products GROUP BY product_id, category, sub_category, description_pt, description_de, description_fr, description_es, description_en, description_zh, color, sizes, production_cost)
UNION ALL
SELECT 'transactions' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM transactions GROUP BY invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, date, discount, line_total, store_id, employee_id, currency, currency_symbol, sku, transaction_type, payment_method, invoice_total)
UNION ALL
SELECT 'stores' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM stores GROUP BY store_id, country, city, store_name, number_of_employees, zip_code, latitude, longitude)
UNION ALL
SELECT 'employees' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM employees GROUP BY employee_id, store_id, name, position)
UNION ALL
SELECT 'discounts' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT count(*) AS n FROM discounts GROUP BY start, "end", discont, description, category, sub_category)
