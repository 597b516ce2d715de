-- The last fetch of every (collection_date, url); equal times fall back to the greater html.
SELECT collection_date, url, status_code, fetched_at, html
FROM (SELECT *, row_number() OVER (PARTITION BY collection_date, url
                                   ORDER BY fetched_at DESC, html DESC) AS rn FROM raw_pages)
WHERE rn = 1
