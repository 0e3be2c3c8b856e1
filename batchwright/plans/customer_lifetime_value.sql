WITH lines AS (
    SELECT *, lower(trim(transaction_type, ' ')) AS kind
    FROM (SELECT DISTINCT * FROM transactions) WHERE lower(trim(transaction_type, ' ')) IN ('sale', 'refund')
), firsts AS (
    SELECT customer_id, min(date::DATE) FILTER (kind = 'sale') AS first FROM lines GROUP BY customer_id
)
SELECT l.customer_id, currency, round(sum(line_total), 2) AS net_spend, count(DISTINCT invoice_id) AS invoices,
       ((SELECT max(date::DATE) FROM lines) - any_value(first))::INTEGER AS tenure_days
FROM lines l JOIN firsts f ON l.customer_id IS NOT DISTINCT FROM f.customer_id
GROUP BY l.customer_id, currency
