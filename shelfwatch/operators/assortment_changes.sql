-- Per category and date: products listed, new since and dropped since the category's previous date.
WITH f AS (@F@),
p AS (SELECT DISTINCT sku, category, collection_date FROM f),
d AS (
  SELECT category, collection_date,
         lag(collection_date) OVER (PARTITION BY category ORDER BY collection_date) AS prev_date
  FROM (SELECT DISTINCT category, collection_date FROM p)),
cur AS (SELECT d.category, d.collection_date, d.prev_date, p.sku FROM d JOIN p USING (category, collection_date))
SELECT category AS category_name, collection_date,
       count(*) AS sku_count,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM p q WHERE q.sku = cur.sku AND q.category = cur.category
                             AND q.collection_date = cur.prev_date)) AS new_skus,
       coalesce((SELECT count(*) FROM p q
                 WHERE q.category = cur.category AND q.collection_date = cur.prev_date
                   AND NOT EXISTS (SELECT 1 FROM p r WHERE r.sku = q.sku AND r.category = q.category
                                                       AND r.collection_date = cur.collection_date)), 0)
         AS dropped_skus
FROM cur GROUP BY category, collection_date, prev_date
