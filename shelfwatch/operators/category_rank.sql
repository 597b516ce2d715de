-- Price rank (most expensive first), percentile and size of each category-day group.
WITH f AS (@F@)
SELECT sku, collection_date, category AS category_name, current_price,
       CAST(rank() OVER (PARTITION BY category, collection_date ORDER BY current_price DESC) AS INTEGER)
         AS category_price_rank,
       floor(percent_rank() OVER (PARTITION BY category, collection_date ORDER BY current_price) * 10000
             + 0.5 + 1e-7) / 10000 AS category_price_percentile,
       count(*) OVER (PARTITION BY category, collection_date) AS category_sku_count
FROM f
