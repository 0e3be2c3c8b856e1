-- Every transactions row with the names of the row rules it breaks (NULL passes each rule).
SELECT invoice_id, line, list_filter([
  CASE WHEN NOT (CAST(invoice_total AS DOUBLE) >= 0 AND CAST(invoice_total AS DOUBLE) <= 100000) THEN 'invoice_total_range' END,
  CASE WHEN NOT (CAST(quantity AS DOUBLE) >= 1 AND CAST(quantity AS DOUBLE) <= 100) THEN 'quantity_range' END,
  CASE WHEN NOT (CAST(unit_price AS DOUBLE) >= 0) THEN 'unit_price_min' END,
  CASE WHEN NOT (CAST(discount AS DOUBLE) >= 0 AND CAST(discount AS DOUBLE) <= 100) THEN 'discount_range' END,
  CASE WHEN transaction_type NOT IN ('Sale', 'Refund') THEN 'transaction_type_allowed' END,
  CASE WHEN payment_method NOT IN ('Cash', 'Credit Card', 'GCash') THEN 'payment_method_allowed' END
], lambda x: x IS NOT NULL) AS failed_rules
FROM transactions
