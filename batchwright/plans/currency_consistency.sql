-- Lines whose currency is not their store's usual one, or whose symbol is not the currency's usual one.
WITH sc AS (
  SELECT store_id, currency, count(*) AS n FROM transactions WHERE currency IS NOT NULL GROUP BY 1, 2
), st AS (
  SELECT store_id, min(currency) AS store_currency FROM sc s
  WHERE n = (SELECT max(n) FROM sc s2 WHERE s2.store_id = s.store_id) GROUP BY 1
), cs AS (
  SELECT currency, currency_symbol, count(*) AS n FROM transactions WHERE currency_symbol IS NOT NULL GROUP BY 1, 2
), us AS (
  SELECT currency, min(currency_symbol) AS usual_symbol FROM cs c
  WHERE n = (SELECT max(n) FROM cs c2 WHERE c2.currency = c.currency) GROUP BY 1
)
SELECT t.invoice_id, t.line, t.store_id, t.currency, st.store_currency, t.currency_symbol, us.usual_symbol
FROM transactions t LEFT JOIN st ON t.store_id = st.store_id LEFT JOIN us ON t.currency = us.currency
WHERE t.currency IS DISTINCT FROM st.store_currency
   OR (t.currency_symbol IS NOT NULL AND t.currency_symbol IS DISTINCT FROM us.usual_symbol)
