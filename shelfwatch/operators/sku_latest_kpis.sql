-- Each product's own latest day of the wide daily metrics.
WITH w AS (@sku_daily_metrics@)
SELECT sku, collection_date, title, current_price, price_volatility_30d, category_price_rank,
       category_price_percentile, day_over_day_change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY collection_date DESC) AS rn FROM w)
WHERE rn = 1
