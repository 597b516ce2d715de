-- Day-over-day price moves beyond 20 percent, largest first.
WITH f AS (@F@),
l AS (SELECT *, lag(current_price) OVER (PARTITION BY sku ORDER BY collection_date) AS prior_day_price FROM f),
p AS (
  SELECT *, CASE WHEN prior_day_price = 0 THEN NULL ELSE
              sign(100.0 * (current_price - prior_day_price) / prior_day_price)
              * floor(abs(100.0 * (current_price - prior_day_price) / prior_day_price) * 100 + 0.5 + 1e-7) / 100
            END AS day_over_day_change_pct
  FROM l)
SELECT sku, collection_date, title, category AS category_name, prior_day_price, current_price,
       day_over_day_change_pct, CASE WHEN day_over_day_change_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM p WHERE abs(100.0 * (current_price - prior_day_price) / nullif(prior_day_price, 0)) > 20.0 + 1e-9
ORDER BY abs(day_over_day_change_pct) DESC, sku, collection_date
