-- Whole-value pattern checks of customer email and telephone.
SELECT 'email' AS column_name, count(email) AS checked,
  count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS violations
FROM customers
UNION ALL
SELECT 'telephone', count(telephone),
  count(*) FILTER (WHERE NOT regexp_full_match(telephone, '\+63[\t\n\x0B\f\r ]9[0-9]{2}-[0-9]{3}-[0-9]{4}'))
FROM customers
