-- First listing URL of every configured (shop, category).
SELECT DISTINCT base_url, category_slug,
       base_url || '/catalogue/category/books/' || category_slug || '/index.html' AS seed_url
FROM crawl_targets
