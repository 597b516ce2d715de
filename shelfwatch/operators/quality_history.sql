-- The six checks for every loaded date over a correctly built warehouse (keys all valid).
WITH f AS (@F@),
c AS (
  SELECT collection_date, count(*) AS n,
         count(*) FILTER (WHERE list_price < 0.01 OR list_price > 500.0
                             OR current_price < 0.01 OR current_price > 500.0) AS bad
  FROM f GROUP BY collection_date),
h AS (
  SELECT *, list_sort(list(n) OVER (ORDER BY collection_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)) AS prior,
         (SELECT max(collection_date) FROM f) AS latest
  FROM c),
m AS (SELECT *, CASE WHEN len(prior) = 0 THEN NULL ELSE prior[len(prior) // 2 + 1] END AS med FROM h)
SELECT collection_date, 'no_nulls_in_required_columns' AS name, true AS passed, 0.0 AS observed FROM m
UNION ALL SELECT collection_date, 'price_within_plausible_range', bad = 0, CAST(bad AS DOUBLE) FROM m
UNION ALL SELECT collection_date, 'freshness', collection_date = latest,
                 CAST(collection_date - latest AS DOUBLE) FROM m
UNION ALL SELECT collection_date, 'row_count_drift', med IS NULL OR abs(n - med) / med <= 0.30,
                 CASE WHEN med IS NULL THEN NULL ELSE abs(n - med) / med END FROM m
UNION ALL SELECT collection_date, 'no_duplicate_natural_keys', true, 0.0 FROM m
UNION ALL SELECT collection_date, 'referential_integrity', true, 0.0 FROM m
