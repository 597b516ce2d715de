-- Price history of the most observed title, newest first.
WITH w AS (@sku_daily_metrics@),
t AS (SELECT title FROM w GROUP BY title ORDER BY count(*) DESC, title LIMIT 1)
SELECT sku, collection_date, title, current_price, avg_price_7d, avg_price_30d, discount_depth,
       category_price_rank
FROM w WHERE title = (SELECT title FROM t)
ORDER BY collection_date DESC, sku
