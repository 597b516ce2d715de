-- The twenty largest premiums on the latest shortlist, with the shortlist's size.
WITH s AS (@repricing_shortlist@)
SELECT sku, title, category_name, current_price, category_median_price, premium_to_category_median,
       (SELECT count(*) FROM s) AS shortlist_size
FROM s ORDER BY premium_to_category_median DESC, sku LIMIT 20
