-- Each daily row's category and the start of the product version in force that day.
WITH f AS (@F@),
s AS (
  SELECT *, lag(title) OVER w AS prev_title, lag(category) OVER w AS prev_category,
         row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY sku ORDER BY collection_date)),
v AS (
  SELECT sku, collection_date AS valid_from,
         lead(collection_date) OVER (PARTITION BY sku ORDER BY collection_date) AS valid_to
  FROM s
  WHERE rn = 1 OR title IS DISTINCT FROM prev_title OR category IS DISTINCT FROM prev_category)
SELECT f.sku, f.collection_date, f.category AS category_name, v.valid_from AS version_valid_from
FROM f JOIN v ON f.sku = v.sku AND v.valid_from <= f.collection_date
             AND (v.valid_to IS NULL OR f.collection_date < v.valid_to)
