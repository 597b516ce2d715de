-- Row counts of the five warehouse tables after a full build.
WITH f AS (@F@),
v AS (@product_history@)
SELECT 'dim_category' AS table_name,
       (SELECT count(*) FROM (SELECT category_name FROM dim_category
                              UNION SELECT category FROM f)) AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM v)
UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT collection_date) FROM f)
UNION ALL SELECT 'fact_price_daily', (SELECT count(*) FROM f)
UNION ALL SELECT 'run_log', (SELECT count(*) FROM run_log)
