-- The distinct transactions rows.
SELECT DISTINCT * FROM transactions
