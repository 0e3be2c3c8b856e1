-- Unordered pairs of campaign rows of one (category, sub_category) whose windows overlap.
WITH d AS (SELECT row_number() OVER () AS id, * FROM discounts),
p AS (
  SELECT x.category, x.sub_category,
    x.start AS xs, x."end" AS xe, x.discont AS xr, x.description AS xd,
    y.start AS ys, y."end" AS ye, y.discont AS yr, y.description AS yd
  FROM d x JOIN d y ON x.id < y.id
   AND x.category IS NOT DISTINCT FROM y.category AND x.sub_category IS NOT DISTINCT FROM y.sub_category
   AND x.start <= y."end" AND y.start <= x."end"
)
SELECT category, sub_category,
  CASE WHEN (xs, xe, xr, xd) <= (ys, ye, yr, yd) THEN xs ELSE ys END AS a_start,
  CASE WHEN (xs, xe, xr, xd) <= (ys, ye, yr, yd) THEN xe ELSE ye END AS a_end,
  CASE WHEN (xs, xe, xr, xd) <= (ys, ye, yr, yd) THEN xr ELSE yr END AS a_rate,
  CASE WHEN (xs, xe, xr, xd) <= (ys, ye, yr, yd) THEN ys ELSE xs END AS b_start,
  CASE WHEN (xs, xe, xr, xd) <= (ys, ye, yr, yd) THEN ye ELSE xe END AS b_end,
  CASE WHEN (xs, xe, xr, xd) <= (ys, ye, yr, yd) THEN yr ELSE xr END AS b_rate
FROM p
