WITH flagged AS (
  SELECT sku, collection_date, premium_to_category_median AS premium,
         coalesce(premium_to_category_median > 0.15, false) AS overpriced
  FROM (@discount_depth@)
), numbered AS (
  SELECT *, lead(collection_date) OVER days AS next_date,
         row_number() OVER days - row_number() OVER (PARTITION BY sku, overpriced ORDER BY collection_date) AS island
  FROM flagged
  WINDOW days AS (PARTITION BY sku ORDER BY collection_date)
)
SELECT sku, min(collection_date) AS first_date, max(collection_date) AS last_date, count(*) AS observations,
       max(premium) AS peak_premium,
       CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS ended_on,
       max(collection_date) = (SELECT max(collection_date) FROM flagged) AS is_current
FROM numbered
WHERE overpriced
GROUP BY sku, island
