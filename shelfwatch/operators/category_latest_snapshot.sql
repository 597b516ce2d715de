-- Category overview rows of the newest collection date.
WITH o AS (@category_overview@)
SELECT category_name, collection_date, sku_count, avg_price, price_spread, price_index
FROM o WHERE collection_date = (SELECT max(collection_date) FROM o)
