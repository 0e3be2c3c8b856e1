-- Each customer job title beside it trimmed with whitespace runs collapsed.
SELECT customer_id, job_title AS raw, regexp_replace(trim(job_title, ' '), '[\t\n\x0B\f\r ]+', ' ', 'g') AS cleaned FROM customers
