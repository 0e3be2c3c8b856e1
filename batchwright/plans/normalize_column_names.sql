-- Original and lower snake-case header of every raw table column.
SELECT table_name, column_name,
  trim(regexp_replace(regexp_replace(regexp_replace(lower(trim(column_name)), '[\t\n\x0B\f\r -]+', '_', 'g'),
       '[^a-z0-9_]', '', 'g'), '_+', '_', 'g'), '_') AS normalized_name
FROM information_schema.columns
WHERE table_name IN ('customers', 'products', 'transactions', 'stores', 'employees', 'discounts')
