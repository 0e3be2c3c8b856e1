-- Each store latitude beside it fixed to decimal(10,6).
SELECT store_id, latitude AS raw, CAST(CAST(latitude AS VARCHAR) AS DECIMAL(10, 6)) AS cleaned FROM stores
