WITH runs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM job_runs) WHERE k = 1
)
SELECT experiment, lower(trim(variant)) AS variant, count(*) AS runs, count(total_time_s) AS timed_runs,
       CAST(quantile_cont(total_time_s, 0.5) AS DOUBLE) AS median_total_time_s,
       min(total_time_s) AS min_total_time_s
FROM runs GROUP BY experiment, lower(trim(variant))
