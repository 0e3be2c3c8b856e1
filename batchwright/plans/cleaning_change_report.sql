-- Per customers column: rows whose curated value differs from the raw value, and rows made NULL.
WITH base AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM customers),
cur AS (
  WITH ws AS (
    SELECT rid, customer_id, date_of_birth,
      regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS name,
      regexp_replace(trim(replace(email, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS email,
      regexp_replace(trim(replace(telephone, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS telephone,
      regexp_replace(trim(replace(city, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS city,
      regexp_replace(trim(replace(country, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS country,
      regexp_replace(trim(replace(gender, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS gender,
      regexp_replace(trim(replace(job_title, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS job_title
    FROM base
  ), ph AS (
    SELECT rid, customer_id, date_of_birth,
      CASE WHEN lower(name) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE name END AS name,
      CASE WHEN lower(email) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE email END AS email,
      CASE WHEN lower(telephone) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE telephone END AS telephone,
      CASE WHEN lower(city) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE city END AS city,
      CASE WHEN lower(country) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE country END AS country,
      CASE WHEN lower(gender) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE gender END AS gender,
      CASE WHEN lower(job_title) IN ('', 'na', 'n/a', 'none', 'null', '-', '_', 'unknown') THEN NULL ELSE job_title END AS job_title
    FROM ws
  ), std AS (
    SELECT rid, customer_id, date_of_birth, job_title, country, gender, telephone, email,
      trim(regexp_replace(regexp_replace(name, '[^a-zA-Z\t\n\x0B\f\r ''\-]', '', 'g'), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ') AS name0,
      array_to_string(list_transform(string_split(lower(city), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') AS city0
    FROM ph
  )
  SELECT
    rid,
    CAST(customer_id AS BIGINT) AS customer_id,
    array_to_string(list_transform(string_split(lower(name0), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') AS name,
    replace(regexp_replace(lower(trim(email, ' ')), '[\t\n\x0B\f\r ]+', '', 'g'), '@fake_', '@') AS email,
    nullif(regexp_replace(regexp_replace(trim(telephone, ' '), '[()]', ' ', 'g'), '[\t\n\x0B\f\r ]+', '+', 'g'), '') AS telephone,
    CASE city0 WHEN '北京' THEN 'Beijing' WHEN '上海' THEN 'Shanghai' WHEN '广州' THEN 'Guangzhou'
      WHEN '深圳' THEN 'Shenzhen' WHEN '重庆' THEN 'Chongqing' WHEN 'Lisboa' THEN 'Lisbon'
      WHEN 'München' THEN 'Munich' ELSE city0 END AS city,
    CASE country WHEN 'Deutschland' THEN 'Germany' WHEN 'España' THEN 'Spain' WHEN '中国' THEN 'China'
      ELSE country END AS country,
    CASE WHEN gender IN ('Male', 'male', 'm') THEN 'M' WHEN gender IN ('Female', 'female', 'f') THEN 'F'
      ELSE gender END AS gender,
    CAST(date_of_birth AS DATE) AS date_of_birth,
    regexp_replace(trim(job_title, ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS job_title,
    TIMESTAMPTZ '2024-01-31 00:00:00+00' AS ingestion_timestamp,
    DATE '2024-01-31' AS batch_date,
    'csv' AS source_system,
    'full' AS load_type
  FROM std
)
  SELECT 'customer_id' AS column_name, 'customer_id' AS curated_name,
    count(*) FILTER (WHERE b.customer_id IS DISTINCT FROM k.customer_id) AS changed,
    count(*) FILTER (WHERE b.customer_id IS NOT NULL AND k.customer_id IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'name' AS column_name, 'name' AS curated_name,
    count(*) FILTER (WHERE b.name IS DISTINCT FROM k.name) AS changed,
    count(*) FILTER (WHERE b.name IS NOT NULL AND k.name IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'email' AS column_name, 'email' AS curated_name,
    count(*) FILTER (WHERE b.email IS DISTINCT FROM k.email) AS changed,
    count(*) FILTER (WHERE b.email IS NOT NULL AND k.email IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'telephone' AS column_name, 'telephone' AS curated_name,
    count(*) FILTER (WHERE b.telephone IS DISTINCT FROM k.telephone) AS changed,
    count(*) FILTER (WHERE b.telephone IS NOT NULL AND k.telephone IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'city' AS column_name, 'city' AS curated_name,
    count(*) FILTER (WHERE b.city IS DISTINCT FROM k.city) AS changed,
    count(*) FILTER (WHERE b.city IS NOT NULL AND k.city IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'country' AS column_name, 'country' AS curated_name,
    count(*) FILTER (WHERE b.country IS DISTINCT FROM k.country) AS changed,
    count(*) FILTER (WHERE b.country IS NOT NULL AND k.country IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'gender' AS column_name, 'gender' AS curated_name,
    count(*) FILTER (WHERE b.gender IS DISTINCT FROM k.gender) AS changed,
    count(*) FILTER (WHERE b.gender IS NOT NULL AND k.gender IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'date_of_birth' AS column_name, 'date_of_birth' AS curated_name,
    count(*) FILTER (WHERE b.date_of_birth IS DISTINCT FROM k.date_of_birth) AS changed,
    count(*) FILTER (WHERE b.date_of_birth IS NOT NULL AND k.date_of_birth IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
UNION ALL
  SELECT 'job_title' AS column_name, 'job_title' AS curated_name,
    count(*) FILTER (WHERE b.job_title IS DISTINCT FROM k.job_title) AS changed,
    count(*) FILTER (WHERE b.job_title IS NOT NULL AND k.job_title IS NULL) AS to_null
  FROM base b JOIN cur k ON b.rid = k.rid
