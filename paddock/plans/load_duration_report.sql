-- Runs, failures, rows and run-time statistics per loader script.
WITH r AS (
  SELECT script_name, duration_seconds, row_number() OVER (PARTITION BY script_name ORDER BY duration_seconds) AS k,
         count(*) OVER (PARTITION BY script_name) AS n
  FROM audit_log WHERE duration_seconds IS NOT NULL),
m AS (SELECT script_name, duration_seconds AS median_seconds FROM r WHERE k = ceil(n / 2))
SELECT a.script_name, count(*) AS runs, count(*) FILTER (WHERE lower(a.status) = 'failure') AS failures,
       CAST(coalesce(sum(a.record_count) FILTER (WHERE NOT coalesce(lower(a.status) = 'failure', false)), 0) AS BIGINT) AS success_rows,
       any_value(m.median_seconds) AS median_seconds, max(a.duration_seconds) AS max_seconds, max(a.run_date) AS last_run
FROM audit_log a LEFT JOIN m ON a.script_name IS NOT DISTINCT FROM m.script_name GROUP BY a.script_name
