-- Daily level, range and index of prices per category (index 100 on its first day).
WITH f AS (@F@),
g AS (
  SELECT category, collection_date, count(*) AS sku_count, avg(current_price) AS mean,
         min(current_price) AS mn, max(current_price) AS mx
  FROM f GROUP BY category, collection_date),
b AS (
  SELECT g.*, first_value(mean) OVER (PARTITION BY category ORDER BY collection_date) AS base FROM g)
SELECT category AS category_name, collection_date, sku_count,
       sign(mean) * floor(abs(mean) * 100 + 0.5 + 1e-7) / 100 AS avg_price,
       sign(mn) * floor(abs(mn) * 100 + 0.5 + 1e-7) / 100 AS min_price,
       sign(mx) * floor(abs(mx) * 100 + 0.5 + 1e-7) / 100 AS max_price,
       sign(mx - mn) * floor(abs(mx - mn) * 100 + 0.5 + 1e-7) / 100 AS price_spread,
       CASE WHEN base = 0 THEN NULL ELSE sign(100.0 * mean / base)
         * floor(abs(100.0 * mean / base) * 100 + 0.5 + 1e-7) / 100 END AS price_index
FROM b
