-- Latest run outcome plus run counts and the success percentage.
WITH latest AS (SELECT run_date, status, finished_at FROM run_log ORDER BY run_id DESC LIMIT 1)
SELECT (SELECT run_date FROM latest) AS latest_run_date,
       (SELECT status FROM latest) AS latest_run_status,
       (SELECT finished_at FROM latest) AS latest_run_finished_at,
       count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'success') AS successful_runs,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         floor(100.0 * count(*) FILTER (WHERE status = 'success') / count(*) * 100 + 0.5 + 1e-7) / 100
       END AS reliability_pct
FROM run_log
