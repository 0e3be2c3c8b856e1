-- Output schema of each curated table: raw columns in order (coordinates as decimal(10,6)), then lineage.
WITH raw AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
    CASE WHEN table_name = 'stores' AND column_name IN ('latitude', 'longitude') THEN 'decimal(10,6)'
    ELSE CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
      WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END END AS data_type
  FROM information_schema.columns WHERE table_name IN ('customers', 'products', 'transactions', 'stores', 'employees', 'discounts')
), width AS (SELECT table_name, max(ordinal) AS n FROM raw GROUP BY table_name),
lineage(pos, column_name, data_type) AS (VALUES
  (1, 'ingestion_timestamp', 'timestamp'), (2, 'batch_date', 'date'), (3, 'source_system', 'string'),
  (4, 'load_type', 'string'))
SELECT table_name, ordinal, column_name, data_type FROM raw
UNION ALL
SELECT w.table_name, CAST(w.n + l.pos AS INTEGER), l.column_name, l.data_type FROM width w, lineage l
