-- Customers of each first-sale month who buy in every month since.
WITH sales AS (
    SELECT DISTINCT customer_id, date_trunc('month', date::DATE)::DATE AS month
    FROM transactions WHERE lower(trim(transaction_type, ' ')) = 'sale' AND customer_id <> 1 AND date IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month) AS cohort FROM sales GROUP BY customer_id
), sizes AS (
    SELECT cohort, count(*) AS customers FROM firsts GROUP BY cohort
), grid AS (
    SELECT cohort, customers, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM sales)) + 1)) AS k FROM sizes
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, k::INTEGER AS months_after, customers, count(s.customer_id) AS active,
       count(s.customer_id) / customers AS retention
FROM grid g JOIN firsts f ON f.cohort = g.cohort
LEFT JOIN sales s ON s.customer_id = f.customer_id AND s.month = g.cohort + to_months(k::INTEGER)
GROUP BY g.cohort, k, customers
