-- Curated products: a default for blank colours, lineage columns appended.
SELECT product_id, category, sub_category, description_pt, description_de, description_fr,
  description_es, description_en, description_zh,
  CASE WHEN color IS NULL OR trim(color, ' ') = '' THEN 'Unknown' ELSE color END AS color,
  sizes, production_cost,
  TIMESTAMPTZ '2024-01-31 00:00:00+00' AS ingestion_timestamp, DATE '2024-01-31' AS batch_date,
  'csv' AS source_system, 'full' AS load_type
FROM products
