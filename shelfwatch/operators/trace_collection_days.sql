-- How far each calendar day's data came, from page archive to run log.
WITH pages AS (SELECT collection_date AS day, count(*) AS archived_pages FROM (@latest_pages@) WHERE status_code = 200 GROUP BY 1),
observed AS (SELECT collection_date AS day, count(*) AS observations FROM price_observations GROUP BY 1),
facts AS (SELECT collection_date AS day, count(*) AS fact_rows FROM (@F@) GROUP BY 1),
runs AS (SELECT run_date AS day, arg_max(status, run_id) AS run_status, arg_max(rows_loaded, run_id) AS rows_logged FROM run_log GROUP BY 1),
ends AS (SELECT min(day) AS a, max(day) AS b FROM (
  SELECT collection_date AS day FROM raw_pages UNION ALL SELECT day FROM observed UNION ALL SELECT day FROM runs)),
days AS (SELECT unnest(generate_series(a::timestamp, b::timestamp, INTERVAL 1 DAY))::date AS day FROM ends)
SELECT day, coalesce(archived_pages, 0) AS archived_pages, coalesce(observations, 0) AS observations, coalesce(fact_rows, 0) AS fact_rows,
       run_status, rows_logged,
       CASE WHEN archived_pages IS NULL AND observations IS NULL THEN 'collection' WHEN observations IS NULL THEN 'extraction'
            WHEN fact_rows IS NULL THEN 'loading' WHEN run_status IS DISTINCT FROM 'success' THEN 'run' END AS stopped_at
FROM days LEFT JOIN pages USING (day) LEFT JOIN observed USING (day) LEFT JOIN facts USING (day) LEFT JOIN runs USING (day)
