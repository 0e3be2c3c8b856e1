-- Curated stores: coordinates fixed to six decimals (through their shortest text form).
SELECT store_id, country, city, store_name, number_of_employees, zip_code,
  CAST(CAST(latitude AS VARCHAR) AS DECIMAL(10, 6)) AS latitude,
  CAST(CAST(longitude AS VARCHAR) AS DECIMAL(10, 6)) AS longitude,
  TIMESTAMPTZ '2024-01-31 00:00:00+00' AS ingestion_timestamp, DATE '2024-01-31' AS batch_date,
  'csv' AS source_system, 'full' AS load_type
FROM stores
