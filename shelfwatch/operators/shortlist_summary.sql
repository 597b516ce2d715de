-- Latest shortlist size against the products observed that day, as a percentage.
WITH f AS (@F@),
s AS (@repricing_shortlist@),
d AS (SELECT max(collection_date) AS day FROM f),
n AS (SELECT count(*) AS on_day FROM f, d WHERE f.collection_date = d.day)
SELECT d.day AS collection_date, (SELECT count(*) FROM s) AS shortlisted, n.on_day AS skus_on_date,
       CASE WHEN n.on_day = 0 THEN NULL ELSE
         floor(100.0 * (SELECT count(*) FROM s) / n.on_day * 10 + 0.5 + 1e-7) / 10 END AS shortlist_pct
FROM d, n
