WITH f AS (
  SELECT source_file, min(site_id) AS site_id, min(sensor_id) AS sensor_id,
         count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at, count(*) AS "rows",
         CAST(regexp_extract(source_file, 'readings_(\d{4})-(\d{2})\.csv$', 1) AS INTEGER) AS y,
         CAST(regexp_extract(source_file, 'readings_(\d{4})-(\d{2})\.csv$', 2) AS INTEGER) AS m
  FROM readings GROUP BY source_file
)
SELECT source_file, site_id, sensor_id, deliveries, first_landed_at, last_landed_at, "rows",
       (epoch(first_landed_at) - epoch(timezone('UTC', make_timestamp(y, m, 1, 0, 0, 0) + INTERVAL 1 MONTH))) / 86400.0 AS days_late
FROM f
