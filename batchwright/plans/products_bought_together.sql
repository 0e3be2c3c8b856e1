WITH items AS (
    SELECT DISTINCT invoice_id, product_id FROM transactions WHERE lower(trim(transaction_type, ' ')) = 'sale'
), n AS (
    SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, baskets,
       baskets::DOUBLE * (SELECT count(DISTINCT invoice_id) FROM items) / (na.n::DOUBLE * nb.n) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
