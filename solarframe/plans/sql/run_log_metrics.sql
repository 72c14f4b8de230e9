WITH runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM job_runs) WHERE k = 1
), c AS (
  SELECT *, max(total_time_s) FILTER (is_control) OVER (PARTITION BY experiment) AS control_time FROM runs
)
SELECT run_id, experiment, variant, rows_processed, total_time_s,
       CASE WHEN rows_processed IS NULL OR total_time_s IS NULL THEN NULL
            WHEN total_time_s = 0 THEN 0.0
            ELSE round_even(rows_processed / total_time_s, 2) END AS rows_per_second,
       CASE WHEN is_control THEN 1.0
            WHEN total_time_s = 0 THEN 0.0
            ELSE round_even(control_time / total_time_s, 4) END AS speedup
FROM c
