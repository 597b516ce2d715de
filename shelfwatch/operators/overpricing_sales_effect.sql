-- Units sold a day, from falling stock counts, of overpriced products and of the rest of their category.
WITH stocked AS (
  SELECT f.sku, f.collection_date, f.category, d.premium_to_category_median > 0.15 AS overpriced,
         coalesce(f.available_count, CASE WHEN f.availability_text = 'Out of stock' THEN 0 END) AS stock
  FROM (@F@) f JOIN (@discount_depth@) d USING (sku, collection_date)
), pairs AS (
  SELECT *, lead(stock) OVER w AS next_stock, lead(collection_date) OVER w AS next_date
  FROM stocked WHERE stock IS NOT NULL
  WINDOW w AS (PARTITION BY sku ORDER BY collection_date)
), summed AS (
  SELECT category AS category_name, coalesce(overpriced, false) AS overpriced, count(*) AS pairs,
         sum(next_date - collection_date)::bigint AS days, sum(greatest(stock - next_stock, 0))::bigint AS units_sold
  FROM pairs WHERE stock > 0 AND next_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, units_sold / days AS units_per_day FROM summed
