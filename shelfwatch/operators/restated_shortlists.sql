-- Each day's repricing shortlist as first published against the one that all deliveries give.
WITH later AS (
  SELECT d.collection_date, min(o.ingest_seq) AS cut
  FROM (SELECT DISTINCT collection_date FROM price_observations) d
  LEFT JOIN price_observations o ON o.collection_date > d.collection_date
  GROUP BY 1
), known AS (
  SELECT o.* FROM price_observations o JOIN later USING (collection_date) WHERE cut IS NULL OR ingest_seq < cut
), final AS (@discount_depth@),
published AS (@published_depth@)
SELECT sku, collection_date,
       CASE WHEN coalesce(p.premium_to_category_median > 0.15, false) AND coalesce(f.premium_to_category_median > 0.15, false) THEN 'kept'
            WHEN f.premium_to_category_median > 0.15 THEN 'added' ELSE 'dropped' END AS change,
       p.premium_to_category_median AS published_premium, f.premium_to_category_median AS final_premium
FROM published p FULL JOIN final f USING (sku, collection_date)
WHERE p.premium_to_category_median > 0.15 OR f.premium_to_category_median > 0.15
