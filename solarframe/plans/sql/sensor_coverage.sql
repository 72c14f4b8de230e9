WITH p AS (
  SELECT sensor_id, min(site_id) AS site_id, min("timestamp") AS first_reading, max("timestamp") AS last_reading,
         count(DISTINCT "timestamp") AS distinct_times, count(*) AS "rows"
  FROM prepared GROUP BY sensor_id
)
SELECT p.sensor_id, p.site_id, s.interval_minutes, first_reading, last_reading, distinct_times, "rows"
FROM p LEFT JOIN sensors s ON p.sensor_id = s.sensor_id
