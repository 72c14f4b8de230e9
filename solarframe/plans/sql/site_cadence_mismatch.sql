WITH times_seen AS (
  SELECT DISTINCT sensor_id, 'files' AS source, "timestamp" AS t FROM prepared
  UNION ALL
  SELECT DISTINCT sensor_id, 'logger' AS source, timezone('UTC', logged_at) AS t FROM logger_readings
)
SELECT s.sensor_id, source, s.site_id, interval_minutes, count(*) AS times,
       count(*) FILTER (minute(t) % interval_minutes <> 0) AS off_grid,
       count(*) FILTER (minute(t) % interval_minutes <> 0) / count(*) AS off_grid_share
FROM times_seen x JOIN sensors s ON x.sensor_id = s.sensor_id
WHERE interval_minutes > 0
GROUP BY s.sensor_id, source, s.site_id, interval_minutes
