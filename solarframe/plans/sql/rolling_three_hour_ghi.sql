WITH d AS (
  SELECT sensor_id, "timestamp", arg_max(ghi, landed_at) AS ghi FROM prepared GROUP BY sensor_id, "timestamp"
)
SELECT sensor_id, "timestamp",
       count(*) OVER w AS readings_3h,
       avg(CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' THEN ghi END) OVER w AS ghi_3h_mean
FROM d
WINDOW w AS (PARTITION BY sensor_id ORDER BY "timestamp"
             RANGE BETWEEN INTERVAL '179 minutes 59 seconds 999999 microseconds' PRECEDING AND CURRENT ROW)
