-- Type-2 versions: a new version whenever title or category differs from the previous day's row.
WITH f AS (@F@),
s AS (
  SELECT *, lag(title) OVER w AS prev_title, lag(category) OVER w AS prev_category,
         row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY sku ORDER BY collection_date)),
v AS (
  SELECT sku, title, category AS category_name, rating, source_url, collection_date AS valid_from
  FROM s
  WHERE rn = 1 OR title IS DISTINCT FROM prev_title OR category IS DISTINCT FROM prev_category)
SELECT sku, title, category_name, rating, source_url, valid_from,
       lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to,
       CASE WHEN lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) IS NULL THEN 1 ELSE 0 END AS is_current
FROM v
