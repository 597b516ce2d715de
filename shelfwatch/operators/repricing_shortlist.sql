-- Products more than 15% above their category median on the latest collection date.
WITH f AS (@F@),
d AS (SELECT * FROM f WHERE collection_date = (SELECT max(collection_date) FROM f)),
o AS (
  SELECT category, collection_date, current_price,
         row_number() OVER (PARTITION BY category, collection_date ORDER BY current_price) - 1 AS pos,
         count(*) OVER (PARTITION BY category, collection_date) AS n
  FROM d),
m AS (
  SELECT category, collection_date,
         (max(CASE WHEN pos = (n - 1) // 2 THEN current_price END)
          + max(CASE WHEN pos = n // 2 THEN current_price END)) / 2 AS med
  FROM o GROUP BY category, collection_date),
r AS (
  SELECT d.sku, d.collection_date, d.title, d.category AS category_name, d.current_price,
         m.med AS category_median_price,
         CASE WHEN m.med = 0 THEN NULL ELSE sign((d.current_price - m.med) / m.med)
           * floor(abs((d.current_price - m.med) / m.med) * 10000 + 0.5 + 1e-7) / 10000 END AS premium_to_category_median,
         CAST(rank() OVER (PARTITION BY d.category ORDER BY d.current_price DESC) AS INTEGER) AS category_price_rank,
         count(*) OVER (PARTITION BY d.category) AS category_sku_count
  FROM d JOIN m USING (category, collection_date))
SELECT * FROM r WHERE premium_to_category_median > 0.15
ORDER BY premium_to_category_median DESC, sku
