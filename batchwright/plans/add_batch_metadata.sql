-- Employees with the lineage columns of the 2024-01-31 batch.
SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS ingestion_timestamp, DATE '2024-01-31' AS batch_date, 'csv' AS source_system, 'full' AS load_type FROM employees
