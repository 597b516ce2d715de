-- Sample standard deviation of the last 30 observed prices of a product.
WITH f AS (@F@),
w AS (
  SELECT sku, collection_date,
         count(*) OVER win AS n_days,
         stddev_samp(current_price) OVER win AS sd
  FROM f
  WINDOW win AS (PARTITION BY sku ORDER BY collection_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT sku, collection_date, n_days,
       CASE WHEN n_days = 1 THEN NULL ELSE sign(sd) * floor(abs(sd) * 10000 + 0.5 + 1e-7) / 10000 END
         AS price_volatility_30d
FROM w
