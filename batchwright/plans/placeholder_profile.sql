-- Per raw text column: non-NULL rows, rows whitespace cleanup changes, U+00A0 rows, placeholders.
SELECT 'customers' AS table_name, 'name' AS column_name, count(name) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> name) AS padded,
  count(*) FILTER (WHERE contains(name, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, count(email) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(email, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> email) AS padded,
  count(*) FILTER (WHERE contains(email, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(email, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'telephone' AS column_name, count(telephone) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(telephone, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> telephone) AS padded,
  count(*) FILTER (WHERE contains(telephone, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(telephone, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, count(city) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(city, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> city) AS padded,
  count(*) FILTER (WHERE contains(city, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(city, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, count(country) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(country, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> country) AS padded,
  count(*) FILTER (WHERE contains(country, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(country, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'gender' AS column_name, count(gender) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(gender, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> gender) AS padded,
  count(*) FILTER (WHERE contains(gender, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(gender, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'job_title' AS column_name, count(job_title) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(job_title, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> job_title) AS padded,
  count(*) FILTER (WHERE contains(job_title, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(job_title, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM customers
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, count(category) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> category) AS padded,
  count(*) FILTER (WHERE contains(category, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'sub_category' AS column_name, count(sub_category) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(sub_category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> sub_category) AS padded,
  count(*) FILTER (WHERE contains(sub_category, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(sub_category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_pt' AS column_name, count(description_pt) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description_pt, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description_pt) AS padded,
  count(*) FILTER (WHERE contains(description_pt, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description_pt, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_de' AS column_name, count(description_de) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description_de, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description_de) AS padded,
  count(*) FILTER (WHERE contains(description_de, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description_de, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_fr' AS column_name, count(description_fr) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description_fr, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description_fr) AS padded,
  count(*) FILTER (WHERE contains(description_fr, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description_fr, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_es' AS column_name, count(description_es) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description_es, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description_es) AS padded,
  count(*) FILTER (WHERE contains(description_es, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description_es, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_en' AS column_name, count(description_en) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description_en, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description_en) AS padded,
  count(*) FILTER (WHERE contains(description_en, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description_en, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'description_zh' AS column_name, count(description_zh) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description_zh, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description_zh) AS padded,
  count(*) FILTER (WHERE contains(description_zh, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description_zh, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'color' AS column_name, count(color) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(color, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> color) AS padded,
  count(*) FILTER (WHERE contains(color, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(color, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'products' AS table_name, 'sizes' AS column_name, count(sizes) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(sizes, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> sizes) AS padded,
  count(*) FILTER (WHERE contains(sizes, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(sizes, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM products
UNION ALL
SELECT 'transactions' AS table_name, 'invoice_id' AS column_name, count(invoice_id) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(invoice_id, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> invoice_id) AS padded,
  count(*) FILTER (WHERE contains(invoice_id, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(invoice_id, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'size' AS column_name, count(size) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(size, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> size) AS padded,
  count(*) FILTER (WHERE contains(size, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(size, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'color' AS column_name, count(color) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(color, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> color) AS padded,
  count(*) FILTER (WHERE contains(color, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(color, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'currency' AS column_name, count(currency) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(currency, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> currency) AS padded,
  count(*) FILTER (WHERE contains(currency, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(currency, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'currency_symbol' AS column_name, count(currency_symbol) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(currency_symbol, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> currency_symbol) AS padded,
  count(*) FILTER (WHERE contains(currency_symbol, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(currency_symbol, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'sku' AS column_name, count(sku) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(sku, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> sku) AS padded,
  count(*) FILTER (WHERE contains(sku, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(sku, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'transaction_type' AS column_name, count(transaction_type) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(transaction_type, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> transaction_type) AS padded,
  count(*) FILTER (WHERE contains(transaction_type, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(transaction_type, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'transactions' AS table_name, 'payment_method' AS column_name, count(payment_method) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(payment_method, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> payment_method) AS padded,
  count(*) FILTER (WHERE contains(payment_method, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(payment_method, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM transactions
UNION ALL
SELECT 'stores' AS table_name, 'country' AS column_name, count(country) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(country, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> country) AS padded,
  count(*) FILTER (WHERE contains(country, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(country, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'city' AS column_name, count(city) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(city, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> city) AS padded,
  count(*) FILTER (WHERE contains(city, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(city, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'store_name' AS column_name, count(store_name) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(store_name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> store_name) AS padded,
  count(*) FILTER (WHERE contains(store_name, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(store_name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'zip_code' AS column_name, count(zip_code) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(zip_code, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> zip_code) AS padded,
  count(*) FILTER (WHERE contains(zip_code, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(zip_code, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM stores
UNION ALL
SELECT 'employees' AS table_name, 'name' AS column_name, count(name) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> name) AS padded,
  count(*) FILTER (WHERE contains(name, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM employees
UNION ALL
SELECT 'employees' AS table_name, 'position' AS column_name, count(position) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(position, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> position) AS padded,
  count(*) FILTER (WHERE contains(position, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(position, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM employees
UNION ALL
SELECT 'discounts' AS table_name, 'description' AS column_name, count(description) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(description, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> description) AS padded,
  count(*) FILTER (WHERE contains(description, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(description, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM discounts
UNION ALL
SELECT 'discounts' AS table_name, 'category' AS column_name, count(category) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> category) AS padded,
  count(*) FILTER (WHERE contains(category, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM discounts
UNION ALL
SELECT 'discounts' AS table_name, 'sub_category' AS column_name, count(sub_category) AS non_null,
  count(*) FILTER (WHERE regexp_replace(trim(replace(sub_category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') <> sub_category) AS padded,
  count(*) FILTER (WHERE contains(sub_category, chr(160))) AS nbsp,
  count(*) FILTER (WHERE lower(regexp_replace(trim(replace(sub_category, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g')) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown')) AS placeholders
FROM discounts
