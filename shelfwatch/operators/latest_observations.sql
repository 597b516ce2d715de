-- F: per (sku, collection_date) the valid observation with the highest ingest_seq.
SELECT sku, collection_date, title, category, list_price, current_price, currency,
       available_count, rating, source_url, price_excl_tax, price_incl_tax, tax,
       availability_text, num_reviews, ingest_seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY sku, collection_date ORDER BY ingest_seq DESC) AS rn
  FROM price_observations
  WHERE sku IS NOT NULL AND title IS NOT NULL AND category IS NOT NULL
    AND list_price IS NOT NULL AND current_price IS NOT NULL
) WHERE rn = 1
