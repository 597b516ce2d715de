-- Runs failed per check name, from the JSON arrays of failed check names.
WITH n AS (
  SELECT DISTINCT run_id, run_date, unnest(from_json(failed_check_names, '["VARCHAR"]')) AS name
  FROM run_log WHERE failed_check_names IS NOT NULL)
SELECT name, count(*) AS failed_runs, max(run_date) AS last_failed_date
FROM n WHERE name IS NOT NULL GROUP BY name
