-- NULLs of every required column before and after curation (only customers' recipe can add NULLs).
WITH base AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM customers),
cur AS (
  WITH ws AS (
    SELECT rid, customer_id, date_of_birth,
      regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS name,
      regexp_replace(trim(replace(email, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS email,
      regexp_replace(trim(replace(telephone, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS telephone,
      regexp_replace(trim(replace(city, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS city,
      regexp_replace(trim(replace(country, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS country,
      regexp_replace(trim(replace(gender, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS gender,
      regexp_replace(trim(replace(job_title, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS job_title
    FROM base
  ), ph AS (
    SELECT rid, customer_id, date_of_birth,
      CASE WHEN lower(name) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE name END AS name,
      CASE WHEN lower(email) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE email END AS email,
      CASE WHEN lower(telephone) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE telephone END AS telephone,
      CASE WHEN lower(city) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE city END AS city,
      CASE WHEN lower(country) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE country END AS country,
      CASE WHEN lower(gender) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE gender END AS gender,
      CASE WHEN lower(job_title) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE job_title END AS job_title
    FROM ws
  ), std AS (
    SELECT rid, customer_id, date_of_birth, job_title, country, gender, telephone, email,
      trim(regexp_replace(regexp_replace(name, '[^a-zA-Z\t\n\x0B\f\r ''\-]', '', 'g'), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS name0,
      array_to_string(list_transform(string_split(lower(city), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') AS city0
    FROM ph
  )
  SELECT
    rid,
    CAST(customer_id AS BIGINT) AS customer_id,
    array_to_string(list_transform(string_split(lower(name0), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') AS name,
    replace(regexp_replace(lower(trim(email, ' ')), '[\t\n\x0B\f\r ]+', '', 'g'), '@fake_', '@') AS email,
    nullif(regexp_replace(regexp_replace(trim(telephone, ' '), '[()]', ' ', 'g'), '[\t\n\x0B\f\r ]+', '+', 'g'), '') AS telephone,
    CASE city0 WHEN '北京' THEN 'Beijing' WHEN '上海' THEN 'Shanghai' WHEN '广州' THEN 'Guangzhou'
      WHEN '深圳' THEN 'Shenzhen' WHEN '重庆' THEN 'Chongqing' WHEN 'Lisboa' THEN 'Lisbon'
      WHEN 'München' THEN 'Munich' ELSE city0 END AS city,
    CASE country WHEN 'Deutschland' THEN 'Germany' WHEN 'España' THEN 'Spain' WHEN '中国' THEN 'China'
      ELSE country END AS country,
    CASE WHEN gender IN ('Male', 'male', 'm') THEN 'M' WHEN gender IN ('Female', 'female', 'f') THEN 'F'
      ELSE gender END AS gender,
    CAST(date_of_birth AS DATE) AS date_of_birth,
    regexp_replace(trim(job_title, ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS job_title,
    TIMESTAMPTZ '2024-01-31 00:00:00+00' AS ingestion_timestamp,
    DATE '2024-01-31' AS batch_date,
    'csv' AS source_system,
    'full' AS load_type
  FROM std
)
  SELECT 'customers' AS table_name, 'customer_id' AS column_name,
    (SELECT count(*) FILTER (WHERE "customer_id" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "customer_id" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'name' AS column_name,
    (SELECT count(*) FILTER (WHERE "name" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "name" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'email' AS column_name,
    (SELECT count(*) FILTER (WHERE "email" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "email" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'telephone' AS column_name,
    (SELECT count(*) FILTER (WHERE "telephone" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "telephone" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'city' AS column_name,
    (SELECT count(*) FILTER (WHERE "city" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "city" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'country' AS column_name,
    (SELECT count(*) FILTER (WHERE "country" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "country" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'gender' AS column_name,
    (SELECT count(*) FILTER (WHERE "gender" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "gender" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'customers' AS table_name, 'date_of_birth' AS column_name,
    (SELECT count(*) FILTER (WHERE "date_of_birth" IS NULL) FROM base) AS nulls_raw,
    (SELECT count(*) FILTER (WHERE "date_of_birth" IS NULL) FROM cur) AS nulls_curated
UNION ALL
  SELECT 'products', 'product_id', count(*) FILTER (WHERE "product_id" IS NULL), count(*) FILTER (WHERE "product_id" IS NULL) FROM products
UNION ALL
  SELECT 'products', 'category', count(*) FILTER (WHERE "category" IS NULL), count(*) FILTER (WHERE "category" IS NULL) FROM products
UNION ALL
  SELECT 'products', 'sub_category', count(*) FILTER (WHERE "sub_category" IS NULL), count(*) FILTER (WHERE "sub_category" IS NULL) FROM products
UNION ALL
  SELECT 'products', 'description_en', count(*) FILTER (WHERE "description_en" IS NULL), count(*) FILTER (WHERE "description_en" IS NULL) FROM products
UNION ALL
  SELECT 'products', 'production_cost', count(*) FILTER (WHERE "production_cost" IS NULL), count(*) FILTER (WHERE "production_cost" IS NULL) FROM products
UNION ALL
  SELECT 'transactions', 'invoice_id', count(*) FILTER (WHERE "invoice_id" IS NULL), count(*) FILTER (WHERE "invoice_id" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'line', count(*) FILTER (WHERE "line" IS NULL), count(*) FILTER (WHERE "line" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'customer_id', count(*) FILTER (WHERE "customer_id" IS NULL), count(*) FILTER (WHERE "customer_id" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'product_id', count(*) FILTER (WHERE "product_id" IS NULL), count(*) FILTER (WHERE "product_id" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'unit_price', count(*) FILTER (WHERE "unit_price" IS NULL), count(*) FILTER (WHERE "unit_price" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'quantity', count(*) FILTER (WHERE "quantity" IS NULL), count(*) FILTER (WHERE "quantity" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'date', count(*) FILTER (WHERE "date" IS NULL), count(*) FILTER (WHERE "date" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'line_total', count(*) FILTER (WHERE "line_total" IS NULL), count(*) FILTER (WHERE "line_total" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'store_id', count(*) FILTER (WHERE "store_id" IS NULL), count(*) FILTER (WHERE "store_id" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'employee_id', count(*) FILTER (WHERE "employee_id" IS NULL), count(*) FILTER (WHERE "employee_id" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'currency', count(*) FILTER (WHERE "currency" IS NULL), count(*) FILTER (WHERE "currency" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'sku', count(*) FILTER (WHERE "sku" IS NULL), count(*) FILTER (WHERE "sku" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'transaction_type', count(*) FILTER (WHERE "transaction_type" IS NULL), count(*) FILTER (WHERE "transaction_type" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'payment_method', count(*) FILTER (WHERE "payment_method" IS NULL), count(*) FILTER (WHERE "payment_method" IS NULL) FROM transactions
UNION ALL
  SELECT 'transactions', 'invoice_total', count(*) FILTER (WHERE "invoice_total" IS NULL), count(*) FILTER (WHERE "invoice_total" IS NULL) FROM transactions
UNION ALL
  SELECT 'stores', 'store_id', count(*) FILTER (WHERE "store_id" IS NULL), count(*) FILTER (WHERE "store_id" IS NULL) FROM stores
UNION ALL
  SELECT 'stores', 'country', count(*) FILTER (WHERE "country" IS NULL), count(*) FILTER (WHERE "country" IS NULL) FROM stores
UNION ALL
  SELECT 'stores', 'city', count(*) FILTER (WHERE "city" IS NULL), count(*) FILTER (WHERE "city" IS NULL) FROM stores
UNION ALL
  SELECT 'stores', 'store_name', count(*) FILTER (WHERE "store_name" IS NULL), count(*) FILTER (WHERE "store_name" IS NULL) FROM stores
UNION ALL
  SELECT 'employees', 'employee_id', count(*) FILTER (WHERE "employee_id" IS NULL), count(*) FILTER (WHERE "employee_id" IS NULL) FROM employees
UNION ALL
  SELECT 'employees', 'store_id', count(*) FILTER (WHERE "store_id" IS NULL), count(*) FILTER (WHERE "store_id" IS NULL) FROM employees
UNION ALL
  SELECT 'employees', 'name', count(*) FILTER (WHERE "name" IS NULL), count(*) FILTER (WHERE "name" IS NULL) FROM employees
UNION ALL
  SELECT 'employees', 'position', count(*) FILTER (WHERE "position" IS NULL), count(*) FILTER (WHERE "position" IS NULL) FROM employees
UNION ALL
  SELECT 'discounts', 'start', count(*) FILTER (WHERE "start" IS NULL), count(*) FILTER (WHERE "start" IS NULL) FROM discounts
UNION ALL
  SELECT 'discounts', 'end', count(*) FILTER (WHERE "end" IS NULL), count(*) FILTER (WHERE "end" IS NULL) FROM discounts
UNION ALL
  SELECT 'discounts', 'discont', count(*) FILTER (WHERE "discont" IS NULL), count(*) FILTER (WHERE "discont" IS NULL) FROM discounts
