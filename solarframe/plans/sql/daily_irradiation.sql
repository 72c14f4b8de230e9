WITH d AS (
  SELECT sensor_id, "timestamp", arg_max(site_id, (landed_at, site_id)) AS site_id, arg_max(ghi, landed_at) AS ghi
  FROM prepared GROUP BY sensor_id, "timestamp"
)
SELECT d.sensor_id, CAST("timestamp" AS DATE) AS day, min(d.site_id) AS site_id, count(*) AS readings,
       coalesce(sum(CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' THEN ghi * s.interval_minutes / 60 / 1000 END), 0.0) AS irradiation_kwh_m2
FROM d JOIN sensors s ON d.sensor_id = s.sensor_id
GROUP BY 1, 2
