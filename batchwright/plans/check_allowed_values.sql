-- Each disallowed raw value with its row count (exact match; NULL passes).
SELECT 'customers' AS table_name, 'gender' AS column_name, gender AS value, count(*) AS rows FROM customers
WHERE gender NOT IN ('Male', 'Female', 'Other') GROUP BY gender
UNION ALL
SELECT 'transactions', 'transaction_type', transaction_type, count(*) FROM transactions
WHERE transaction_type NOT IN ('Sale', 'Refund') GROUP BY transaction_type
UNION ALL
SELECT 'transactions', 'payment_method', payment_method, count(*) FROM transactions
WHERE payment_method NOT IN ('Cash', 'Credit Card', 'GCash') GROUP BY payment_method
