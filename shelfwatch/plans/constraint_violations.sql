-- Constraint violations of a correct build: only refused observations count.
SELECT 'null_required' AS rule,
       (SELECT count(*) FROM price_observations WHERE sku IS NULL OR title IS NULL OR category IS NULL
               OR list_price IS NULL OR current_price IS NULL) AS violations
UNION ALL SELECT 'duplicate_fact_key', 0
UNION ALL SELECT 'duplicate_product_version', 0
UNION ALL SELECT 'duplicate_category_name', 0
UNION ALL SELECT 'dangling_product', 0
UNION ALL SELECT 'dangling_category', 0
UNION ALL SELECT 'dangling_date', 0
