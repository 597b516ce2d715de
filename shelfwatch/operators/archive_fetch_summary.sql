-- Fetches, distinct and refetched URLs, error and late fetches per archive date.
WITH u AS (
  SELECT collection_date, url, count(*) AS n,
         count(*) FILTER (WHERE status_code <> 200) AS errors,
         count(*) FILTER (WHERE fetched_at >= CAST(collection_date + 1 AS TIMESTAMPTZ)) AS late
  FROM raw_pages GROUP BY collection_date, url)
SELECT collection_date, sum(n) AS fetches, count(*) AS distinct_urls,
       count(*) FILTER (WHERE n > 1) AS refetched_urls, sum(errors) AS error_fetches,
       sum(late) AS late_fetches
FROM u GROUP BY collection_date
