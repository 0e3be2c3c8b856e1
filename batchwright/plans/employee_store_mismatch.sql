-- Lines rung up by an existing employee of another store.
SELECT t.invoice_id, t.line, t.store_id, t.employee_id, e.store_id AS employee_store_id
FROM transactions t JOIN employees e ON t.employee_id = e.employee_id
WHERE t.store_id IS DISTINCT FROM e.store_id
