-- Calendar row per loaded date: weekday 0 = Sunday, Monday-based week number from 0.
WITH f AS (@F@)
SELECT DISTINCT collection_date AS date_key,
       CAST(year(collection_date) AS INTEGER) AS year,
       CAST(month(collection_date) AS INTEGER) AS month,
       CAST(day(collection_date) AS INTEGER) AS day,
       CAST(dayofweek(collection_date) AS INTEGER) AS day_of_week,
       CAST(strftime(collection_date, '%W') AS INTEGER) AS week_of_year,
       CASE WHEN dayofweek(collection_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM f
