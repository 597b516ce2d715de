-- Change since the previous and the seventh previous observed row of a product.
WITH f AS (@F@),
l AS (
  SELECT sku, collection_date, current_price,
         lag(current_price, 1) OVER (PARTITION BY sku ORDER BY collection_date) AS prior_day_price,
         lag(current_price, 7) OVER (PARTITION BY sku ORDER BY collection_date) AS prior_week_price
  FROM f)
SELECT sku, collection_date, current_price,
       prior_day_price,
       current_price - prior_day_price AS day_over_day_change,
       CASE WHEN prior_day_price = 0 THEN NULL ELSE
         sign(100.0 * (current_price - prior_day_price) / prior_day_price)
         * floor(abs(100.0 * (current_price - prior_day_price) / prior_day_price) * 100 + 0.5 + 1e-7) / 100 END
         AS day_over_day_change_pct,
       prior_week_price,
       current_price - prior_week_price AS week_over_week_change,
       CASE WHEN prior_week_price = 0 THEN NULL ELSE
         sign(100.0 * (current_price - prior_week_price) / prior_week_price)
         * floor(abs(100.0 * (current_price - prior_week_price) / prior_week_price) * 100 + 0.5 + 1e-7) / 100 END
         AS week_over_week_change_pct
FROM l
