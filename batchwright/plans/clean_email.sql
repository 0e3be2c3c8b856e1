-- Each customer email beside its cleaned form.
SELECT customer_id, email AS raw, replace(regexp_replace(lower(trim(email, ' ')), '[\t\n\x0B\f\r ]+', '', 'g'), '@fake_', '@') AS cleaned FROM customers
