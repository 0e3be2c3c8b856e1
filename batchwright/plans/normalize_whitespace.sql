-- Each customer name beside its whitespace form.
SELECT customer_id, name AS raw, regexp_replace(trim(replace(name, chr(160), ' '), ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS cleaned FROM customers
