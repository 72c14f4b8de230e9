WITH t AS (
  SELECT DISTINCT p.sensor_id, "timestamp", s.interval_minutes
  FROM prepared p JOIN sensors s ON p.sensor_id = s.sensor_id
), l AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev FROM t
)
SELECT sensor_id, prev AS gap_start, "timestamp" AS gap_end,
       CAST(floor((epoch("timestamp") - epoch(prev)) / 60 / interval_minutes) - 1 AS BIGINT) AS missing_intervals
FROM l WHERE prev IS NOT NULL AND (epoch("timestamp") - epoch(prev)) / 60 > interval_minutes
