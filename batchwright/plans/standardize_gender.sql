-- Each customer gender beside its one-letter code where one applies.
SELECT customer_id, gender AS raw, CASE WHEN gender IN ('Male', 'male', 'm') THEN 'M' WHEN gender IN ('Female', 'female', 'f') THEN 'F' ELSE gender END AS cleaned FROM customers
