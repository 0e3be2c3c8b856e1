-- Lines whose line_total differs from price x quantity x (1 - discount) by more than half a cent.
SELECT invoice_id, line, line_total, expected FROM (
  SELECT invoice_id, line, line_total,
    CAST(round(CAST(unit_price AS DECIMAL(20, 6)) * CAST(quantity AS DECIMAL(20, 0))
      * (1 - CAST(coalesce(discount, 0) AS DECIMAL(20, 6))), 2) AS DOUBLE) AS expected
  FROM transactions)
WHERE abs(line_total - expected) > 0.005
