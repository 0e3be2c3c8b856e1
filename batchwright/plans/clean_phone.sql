-- Each customer telephone beside its cleaned form.
SELECT customer_id, telephone AS raw, nullif(regexp_replace(regexp_replace(trim(telephone, ' '), '[()]', ' ', 'g'), '[\t\n\x0B\f\r ]+', '+', 'g'), '') AS cleaned FROM customers
