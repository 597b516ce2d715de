-- The repricing shortlist of every collection date.
WITH w AS (@sku_daily_metrics@)
SELECT sku, collection_date, title, category_name, current_price, category_median_price,
       premium_to_category_median, category_price_rank, category_sku_count
FROM w WHERE premium_to_category_median > 0.15
