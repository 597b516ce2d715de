WITH moves AS (
  SELECT category, collection_date,
         current_price / lag(current_price) OVER (PARTITION BY sku, category ORDER BY collection_date) AS move
  FROM (@F@)
  WHERE current_price BETWEEN 0.01 AND 500.00
), daily AS (
  SELECT category AS category_name, collection_date, count(move) AS matched_skus,
         coalesce(geometric_mean(move), 1.0) AS price_relative
  FROM moves
  GROUP BY ALL
)
SELECT *, 100 * exp(sum(ln(price_relative)) OVER (PARTITION BY category_name ORDER BY collection_date)) AS price_index
FROM daily
