-- Discount against list price and premium over the category-day median.
WITH f AS (@F@),
o AS (
  SELECT category, collection_date, current_price,
         row_number() OVER (PARTITION BY category, collection_date ORDER BY current_price) - 1 AS pos,
         count(*) OVER (PARTITION BY category, collection_date) AS n
  FROM f),
m AS (
  SELECT category, collection_date,
         (max(CASE WHEN pos = (n - 1) // 2 THEN current_price END)
          + max(CASE WHEN pos = n // 2 THEN current_price END)) / 2 AS med
  FROM o GROUP BY category, collection_date)
SELECT f.sku, f.collection_date, f.category AS category_name, f.list_price, f.current_price,
       CASE WHEN f.list_price = 0 THEN NULL ELSE
         sign((f.list_price - f.current_price) / f.list_price)
         * floor(abs((f.list_price - f.current_price) / f.list_price) * 10000 + 0.5 + 1e-7) / 10000 END
         AS discount_depth,
       m.med AS category_median_price,
       CASE WHEN m.med = 0 THEN NULL ELSE
         sign((f.current_price - m.med) / m.med)
         * floor(abs((f.current_price - m.med) / m.med) * 10000 + 0.5 + 1e-7) / 10000 END
         AS premium_to_category_median
FROM f JOIN m USING (category, collection_date)
