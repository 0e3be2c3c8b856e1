-- Each customer city beside its title-cased, translated form.
SELECT customer_id, city AS raw, CASE array_to_string(list_transform(string_split(lower(city), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') WHEN '北京' THEN 'Beijing' WHEN '上海' THEN 'Shanghai' WHEN '广州' THEN 'Guangzhou' WHEN '深圳' THEN 'Shenzhen' WHEN '重庆' THEN 'Chongqing' WHEN 'Lisboa' THEN 'Lisbon' WHEN 'München' THEN 'Munich' ELSE array_to_string(list_transform(string_split(lower(city), ' '), lambda w: concat(upper(w[1]), w[2:])), ' ') END AS cleaned FROM customers
