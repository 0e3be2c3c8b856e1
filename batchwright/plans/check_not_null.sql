-- NULL count of every required column of the six raw tables.
SELECT * FROM (
  SELECT 'customers' AS table_name, c AS column_name, n AS nulls FROM (
    SELECT UNNEST(['customer_id','name','email','telephone','city','country','gender','date_of_birth']) AS c,
           UNNEST([count(*) FILTER (customer_id IS NULL), count(*) FILTER (name IS NULL),
                   count(*) FILTER (email IS NULL), count(*) FILTER (telephone IS NULL),
                   count(*) FILTER (city IS NULL), count(*) FILTER (country IS NULL),
                   count(*) FILTER (gender IS NULL), count(*) FILTER (date_of_birth IS NULL)]) AS n
    FROM customers)
  UNION ALL
  SELECT 'products', c, n FROM (
    SELECT UNNEST(['product_id','category','sub_category','description_en','production_cost']) AS c,
           UNNEST([count(*) FILTER (product_id IS NULL), count(*) FILTER (category IS NULL),
                   count(*) FILTER (sub_category IS NULL), count(*) FILTER (description_en IS NULL),
                   count(*) FILTER (production_cost IS NULL)]) AS n
    FROM products)
  UNION ALL
  SELECT 'transactions', c, n FROM (
    SELECT UNNEST(['invoice_id','line','customer_id','product_id','unit_price','quantity','date',
                   'line_total','store_id','employee_id','currency','sku','transaction_type',
                   'payment_method','invoice_total']) AS c,
           UNNEST([count(*) FILTER (invoice_id IS NULL), count(*) FILTER (line IS NULL),
                   count(*) FILTER (customer_id IS NULL), count(*) FILTER (product_id IS NULL),
                   count(*) FILTER (unit_price IS NULL), count(*) FILTER (quantity IS NULL),
                   count(*) FILTER (date IS NULL), count(*) FILTER (line_total IS NULL),
                   count(*) FILTER (store_id IS NULL), count(*) FILTER (employee_id IS NULL),
                   count(*) FILTER (currency IS NULL), count(*) FILTER (sku IS NULL),
                   count(*) FILTER (transaction_type IS NULL), count(*) FILTER (payment_method IS NULL),
                   count(*) FILTER (invoice_total IS NULL)]) AS n
    FROM transactions)
  UNION ALL
  SELECT 'stores', c, n FROM (
    SELECT UNNEST(['store_id','country','city','store_name']) AS c,
           UNNEST([count(*) FILTER (store_id IS NULL), count(*) FILTER (country IS NULL),
                   count(*) FILTER (city IS NULL), count(*) FILTER (store_name IS NULL)]) AS n
    FROM stores)
  UNION ALL
  SELECT 'employees', c, n FROM (
    SELECT UNNEST(['employee_id','store_id','name','position']) AS c,
           UNNEST([count(*) FILTER (employee_id IS NULL), count(*) FILTER (store_id IS NULL),
                   count(*) FILTER (name IS NULL), count(*) FILTER (position IS NULL)]) AS n
    FROM employees)
  UNION ALL
  SELECT 'discounts', c, n FROM (
    SELECT UNNEST(['start','end','discont']) AS c,
           UNNEST([count(*) FILTER (start IS NULL), count(*) FILTER ("end" IS NULL),
                   count(*) FILTER (discont IS NULL)]) AS n
    FROM discounts)
)
