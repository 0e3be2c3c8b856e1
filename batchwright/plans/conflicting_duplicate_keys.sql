-- Keys carrying two or more different row versions (NULL key parts equal).
SELECT 'customers' AS table_name, [CAST(customer_id AS VARCHAR)] AS key_values, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT customer_id, name, email, telephone, city, country, gender, date_of_birth, job_title, count(*) AS n FROM customers GROUP BY ALL) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, [CAST(product_id AS VARCHAR)] AS key_values, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT product_id, category, sub_category, description_pt, description_de, description_fr, description_es, description_en, description_zh, color, sizes, production_cost, count(*) AS n FROM products GROUP BY ALL) GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions' AS table_name, [invoice_id, CAST(line AS VARCHAR)] AS key_values, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT invoice_id, line, customer_id, product_id, size, color, unit_price, quantity, date, discount, line_total, store_id, employee_id, currency, currency_symbol, sku, transaction_type, payment_method, invoice_total, count(*) AS n FROM transactions GROUP BY ALL) GROUP BY invoice_id, line HAVING count(*) > 1
UNION ALL
SELECT 'discounts' AS table_name, [strftime(start, '%Y-%m-%d'), strftime("end", '%Y-%m-%d'), category, sub_category] AS key_values, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT start, "end", discont, description, category, sub_category, count(*) AS n FROM discounts GROUP BY ALL) GROUP BY start, "end", category, sub_category HAVING count(*) > 1
