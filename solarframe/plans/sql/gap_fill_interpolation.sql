WITH d AS (
  SELECT p.sensor_id, "timestamp", arg_max(ghi, landed_at) AS ghi, any_value(s.interval_minutes) AS step
  FROM prepared p JOIN sensors s ON p.sensor_id = s.sensor_id GROUP BY p.sensor_id, "timestamp"
), l AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev_ts,
            lag(ghi) OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev_ghi
  FROM d
), g AS (
  SELECT *, (epoch("timestamp") - epoch(prev_ts)) / 60 AS apart FROM l WHERE prev_ts IS NOT NULL
), f AS (
  SELECT *, CAST(apart / step AS BIGINT) - 1 AS missing FROM g
  WHERE apart > step AND apart % step = 0 AND CAST(ghi AS VARCHAR) <> 'nan' AND CAST(prev_ghi AS VARCHAR) <> 'nan'
        AND ghi IS NOT NULL AND prev_ghi IS NOT NULL
)
SELECT sensor_id, prev_ts + to_minutes(CAST(k * step AS BIGINT)) AS "timestamp",
       prev_ghi + (ghi - prev_ghi) * k / (missing + 1) AS ghi_filled
FROM f, range(1, missing + 1) AS r(k)
WHERE missing BETWEEN 1 AND 6
