-- Ids referred to but absent from the referenced table's first column.
SELECT 'transactions.customer' AS relation, customer_id AS missing_id, count(*) AS rows FROM transactions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transactions.product', product_id, count(*) FROM transactions
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transactions.store', store_id, count(*) FROM transactions
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'transactions.employee', employee_id, count(*) FROM transactions
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'employees.store', store_id, count(*) FROM employees
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL) GROUP BY 2
