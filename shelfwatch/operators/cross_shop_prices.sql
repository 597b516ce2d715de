-- Each product's price against the lowest price of the same book in other shops that day.
WITH f AS (
  SELECT sku, collection_date, title, split_part(source_url, '/catalogue/', 1) AS shop, current_price,
         nullif(trim(regexp_replace(lower(nfc_normalize(title)), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '') AS book
  FROM (@F@) WHERE current_price BETWEEN 0.01 AND 500.00
), others AS (
  SELECT a.sku, a.collection_date, a.title, a.shop, a.current_price, count(DISTINCT b.shop) AS other_shops,
         min(b.current_price) AS lowest_other_price, arg_min(b.shop, (b.current_price, b.shop)) AS cheapest_other_shop
  FROM f a LEFT JOIN f b ON a.book = b.book AND a.collection_date = b.collection_date AND a.shop <> b.shop
  GROUP BY ALL
)
SELECT *, (current_price - lowest_other_price) / lowest_other_price AS price_gap FROM others
