-- One wide row per product and day with every daily metric.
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
  FROM o GROUP BY category, collection_date),
w AS (
  SELECT f.*,
         avg(current_price) OVER (PARTITION BY sku ORDER BY collection_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_price_7d,
         avg(current_price) OVER (PARTITION BY sku ORDER BY collection_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS avg_price_30d,
         count(*) OVER (PARTITION BY sku ORDER BY collection_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
         stddev_samp(current_price) OVER (PARTITION BY sku ORDER BY collection_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sd,
         lag(current_price, 1) OVER (PARTITION BY sku ORDER BY collection_date) AS p1,
         lag(current_price, 7) OVER (PARTITION BY sku ORDER BY collection_date) AS p7,
         CAST(rank() OVER (PARTITION BY category, collection_date ORDER BY current_price DESC) AS INTEGER) AS category_price_rank,
         floor(percent_rank() OVER (PARTITION BY category, collection_date ORDER BY current_price) * 10000 + 0.5 + 1e-7) / 10000 AS category_price_percentile,
         count(*) OVER (PARTITION BY category, collection_date) AS category_sku_count
  FROM f)
SELECT w.sku, w.collection_date, w.title, w.category AS category_name, w.list_price, w.current_price,
       w.available_count, w.avg_price_7d, w.avg_price_30d,
       w.current_price - w.p1 AS day_over_day_change,
       CASE WHEN w.p1 = 0 THEN NULL ELSE sign(100.0 * (w.current_price - w.p1) / w.p1)
         * floor(abs(100.0 * (w.current_price - w.p1) / w.p1) * 100 + 0.5 + 1e-7) / 100 END AS day_over_day_change_pct,
       w.current_price - w.p7 AS week_over_week_change,
       CASE WHEN w.p7 = 0 THEN NULL ELSE sign(100.0 * (w.current_price - w.p7) / w.p7)
         * floor(abs(100.0 * (w.current_price - w.p7) / w.p7) * 100 + 0.5 + 1e-7) / 100 END AS week_over_week_change_pct,
       w.category_price_rank, w.category_price_percentile, w.category_sku_count,
       CASE WHEN w.list_price = 0 THEN NULL ELSE sign((w.list_price - w.current_price) / w.list_price)
         * floor(abs((w.list_price - w.current_price) / w.list_price) * 10000 + 0.5 + 1e-7) / 10000 END AS discount_depth,
       m.med AS category_median_price,
       CASE WHEN m.med = 0 THEN NULL ELSE sign((w.current_price - m.med) / m.med)
         * floor(abs((w.current_price - m.med) / m.med) * 10000 + 0.5 + 1e-7) / 10000 END AS premium_to_category_median,
       CASE WHEN w.n30 = 1 THEN NULL ELSE sign(w.sd) * floor(abs(w.sd) * 10000 + 0.5 + 1e-7) / 10000 END AS price_volatility_30d
FROM w JOIN m USING (category, collection_date)
