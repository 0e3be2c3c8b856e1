-- Customers cast to their contract types (already those types in Parquet).
SELECT customer_id, name, email, telephone, city, country, gender, CAST(date_of_birth AS DATE) AS date_of_birth, job_title FROM customers
