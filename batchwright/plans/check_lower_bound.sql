-- Rows outside each declared bound (inclusive; NULL passes).
SELECT 'transactions' AS table_name, 'quantity' AS column_name, 1.0::DOUBLE AS lower, NULL::DOUBLE AS upper,
  count(*) FILTER (WHERE CAST(quantity AS DOUBLE) < 1) AS violations FROM transactions
UNION ALL SELECT 'transactions', 'unit_price', 0.0, NULL, count(*) FILTER (WHERE unit_price < 0) FROM transactions
UNION ALL SELECT 'transactions', 'discount', 0.0, 100.0,
  count(*) FILTER (WHERE discount < 0 OR discount > 100 OR isnan(discount)) FROM transactions
UNION ALL SELECT 'transactions', 'invoice_total', 0.0, NULL, count(*) FILTER (WHERE invoice_total < 0) FROM transactions
UNION ALL SELECT 'products', 'production_cost', 0.0, NULL, count(*) FILTER (WHERE production_cost < 0) FROM products
UNION ALL SELECT 'stores', 'number_of_employees', 1.0, NULL,
  count(*) FILTER (WHERE CAST(number_of_employees AS DOUBLE) < 1) FROM stores
