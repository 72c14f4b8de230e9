WITH t AS (
  SELECT DISTINCT p.sensor_id, "timestamp", s.interval_minutes
  FROM prepared p JOIN sensors s ON p.sensor_id = s.sensor_id
), d AS (
  SELECT sensor_id, CAST("timestamp" AS DATE) AS day, any_value(interval_minutes) AS step, count(*) AS n
  FROM t GROUP BY 1, 2
), c AS (
  SELECT sensor_id, day,
         day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INTEGER) AS island
  FROM d WHERE n >= floor(1440 / step)
), r AS (
  SELECT sensor_id, count(*) AS length, min(day) AS start, max(day) AS "end" FROM c GROUP BY sensor_id, island
), b AS (
  SELECT sensor_id, sum(length) AS complete_days,
         arg_max((length, start, "end"), (length, -date_diff('day', DATE '1970-01-01', start))) AS best
  FROM r GROUP BY sensor_id
)
SELECT s.sensor_id, CAST(coalesce(complete_days, 0) AS BIGINT) AS complete_days,
       CAST(coalesce(best[1], 0) AS BIGINT) AS longest_streak, best[2] AS streak_start, best[3] AS streak_end
FROM (SELECT DISTINCT sensor_id FROM d) s LEFT JOIN b ON s.sensor_id = b.sensor_id
