-- Exact median selling price per category and day: mean of the middle pair for even sizes.
WITH f AS (@F@),
o AS (
  SELECT category, collection_date, current_price,
         row_number() OVER (PARTITION BY category, collection_date ORDER BY current_price) - 1 AS pos,
         count(*) OVER (PARTITION BY category, collection_date) AS n
  FROM f)
SELECT category AS category_name, collection_date, max(n) AS sku_count,
       (max(CASE WHEN pos = (n - 1) // 2 THEN current_price END)
        + max(CASE WHEN pos = n // 2 THEN current_price END)) / 2 AS category_median_price
FROM o GROUP BY category, collection_date
