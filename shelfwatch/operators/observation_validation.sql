-- Quarantined observations: the first NULL among title, category, list and selling price.
SELECT sku, collection_date, ingest_seq,
       CASE WHEN title IS NULL THEN 'null_title'
            WHEN category IS NULL THEN 'null_category'
            WHEN list_price IS NULL THEN 'null_list_price'
            ELSE 'null_current_price' END AS reason
FROM price_observations
WHERE title IS NULL OR category IS NULL OR list_price IS NULL OR current_price IS NULL
