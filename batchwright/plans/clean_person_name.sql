-- Each customer name beside its cleaned form: ASCII letters, apostrophes and hyphens kept, words capitalised.
SELECT customer_id, name AS raw, array_to_string(list_transform(string_split(lower(trim(regexp_replace(regexp_replace(name, '[^a-zA-Z\t\n\x0B\f\r ''\-]', '', 'g'), '[\t\n\x0B\f\r ]+', ' ', 'g'), ' ')), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') AS cleaned FROM customers
