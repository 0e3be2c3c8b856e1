-- Change of each transactions column from month to month, from cumulative shares of its values.
WITH cells AS (
    SELECT strftime(date::DATE, '%Y-%m') AS month, unnest([
        {'c': 'size', 't': size, 'x': NULL::DOUBLE}, {'c': 'color', 't': color, 'x': NULL}, {'c': 'currency', 't': currency, 'x': NULL},
        {'c': 'currency_symbol', 't': currency_symbol, 'x': NULL}, {'c': 'transaction_type', 't': transaction_type, 'x': NULL},
        {'c': 'payment_method', 't': payment_method, 'x': NULL}, {'c': 'unit_price', 't': NULL, 'x': unit_price},
        {'c': 'quantity', 't': NULL, 'x': quantity::DOUBLE}, {'c': 'discount', 't': NULL, 'x': discount},
        {'c': 'line_total', 't': NULL, 'x': line_total}, {'c': 'invoice_total', 't': NULL, 'x': invoice_total}]) AS v
    FROM transactions WHERE date IS NOT NULL
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM cells)
), totals AS (
    SELECT month, v.c AS c, count(*) AS n, count(*) FILTER (v.t IS NOT NULL OR v.x IS NOT NULL) AS filled FROM cells GROUP BY ALL
), pairs AS (
    SELECT m.month, a.c, 1 - b.filled / b.n AS nulls_before, 1 - a.filled / a.n AS nulls_now, a.filled AS now, b.filled AS earlier
    FROM months m JOIN totals a ON a.month = m.month JOIN totals b ON b.month = m.before AND b.c = a.c
), shares AS (
    SELECT p.month, p.c, v.t AS t, v.x AS x,
           count(*) FILTER (cells.month = p.month) / p.now - count(*) FILTER (cells.month <> p.month) / p.earlier AS gap
    FROM pairs p JOIN months m ON m.month = p.month JOIN cells ON cells.month IN (m.month, m.before) AND v.c = p.c
    WHERE (v.t IS NOT NULL OR v.x IS NOT NULL) AND p.now > 0 AND p.earlier > 0
    GROUP BY p.month, p.c, v.t, v.x, p.now, p.earlier
), drifts AS (
    SELECT month, c, CASE WHEN count(t) > 0 THEN sum(abs(gap)) / 2 ELSE max(abs(upto)) END AS drift
    FROM (SELECT *, sum(gap) OVER (PARTITION BY month, c ORDER BY x) AS upto FROM shares) GROUP BY month, c
)
SELECT p.month, p.c AS column_name, nulls_before, nulls_now, drift FROM pairs p LEFT JOIN drifts d ON d.month = p.month AND d.c = p.c
