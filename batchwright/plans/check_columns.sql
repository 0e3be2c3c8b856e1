-- Contract column names against actual column names of the six raw tables: ok, missing or extra.
WITH contract(table_name, column_name, ordinal, expected_type) AS (VALUES
  ('customers', 'customer_id', 1, 'bigint'),
  ('customers', 'name', 2, 'string'),
  ('customers', 'email', 3, 'string'),
  ('customers', 'telephone', 4, 'string'),
  ('customers', 'city', 5, 'string'),
  ('customers', 'country', 6, 'string'),
  ('customers', 'gender', 7, 'string'),
  ('customers', 'date_of_birth', 8, 'date'),
  ('customers', 'job_title', 9, 'string'),
  ('products', 'product_id', 1, 'bigint'),
  ('products', 'category', 2, 'string'),
  ('products', 'sub_category', 3, 'string'),
  ('products', 'description_pt', 4, 'string'),
  ('products', 'description_de', 5, 'string'),
  ('products', 'description_fr', 6, 'string'),
  ('products', 'description_es', 7, 'string'),
  ('products', 'description_en', 8, 'string'),
  ('products', 'description_zh', 9, 'string'),
  ('products', 'color', 10, 'string'),
  ('products', 'sizes', 11, 'string'),
  ('products', 'production_cost', 12, 'double'),
  ('transactions', 'invoice_id', 1, 'string'),
  ('transactions', 'line', 2, 'int'),
  ('transactions', 'customer_id', 3, 'bigint'),
  ('transactions', 'product_id', 4, 'bigint'),
  ('transactions', 'size', 5, 'string'),
  ('transactions', 'color', 6, 'string'),
  ('transactions', 'unit_price', 7, 'double'),
  ('transactions', 'quantity', 8, 'int'),
  ('transactions', 'date', 9, 'date'),
  ('transactions', 'discount', 10, 'double'),
  ('transactions', 'line_total', 11, 'double'),
  ('transactions', 'store_id', 12, 'bigint'),
  ('transactions', 'employee_id', 13, 'bigint'),
  ('transactions', 'currency', 14, 'string'),
  ('transactions', 'currency_symbol', 15, 'string'),
  ('transactions', 'sku', 16, 'string'),
  ('transactions', 'transaction_type', 17, 'string'),
  ('transactions', 'payment_method', 18, 'string'),
  ('transactions', 'invoice_total', 19, 'double'),
  ('stores', 'store_id', 1, 'bigint'),
  ('stores', 'country', 2, 'string'),
  ('stores', 'city', 3, 'string'),
  ('stores', 'store_name', 4, 'string'),
  ('stores', 'number_of_employees', 5, 'int'),
  ('stores', 'zip_code', 6, 'string'),
  ('stores', 'latitude', 7, 'double'),
  ('stores', 'longitude', 8, 'double'),
  ('employees', 'employee_id', 1, 'bigint'),
  ('employees', 'store_id', 2, 'bigint'),
  ('employees', 'name', 3, 'string'),
  ('employees', 'position', 4, 'string'),
  ('discounts', 'start', 1, 'date'),
  ('discounts', 'end', 2, 'date'),
  ('discounts', 'discont', 3, 'double'),
  ('discounts', 'description', 4, 'string'),
  ('discounts', 'category', 5, 'string'),
  ('discounts', 'sub_category', 6, 'string')
), actual AS (
  SELECT table_name, column_name FROM information_schema.columns WHERE table_name IN ('customers', 'products', 'transactions', 'stores', 'employees', 'discounts')
)
SELECT coalesce(c.table_name, a.table_name) AS table_name, coalesce(c.column_name, a.column_name) AS column_name,
  CASE WHEN c.column_name IS NULL THEN 'extra' WHEN a.column_name IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM contract c FULL OUTER JOIN actual a ON c.table_name = a.table_name AND c.column_name = a.column_name
