WITH d AS (SELECT DISTINCT source_file, landed_at FROM prepared),
r AS (
  SELECT source_file, landed_at,
         lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS previous_landed_at
  FROM d
),
x AS (
  SELECT source_file, landed_at, sensor_id, "timestamp", max((ghi, dni, dhi)) AS v
  FROM prepared GROUP BY ALL
),
cur AS (
  SELECT x.*, r.previous_landed_at FROM x JOIN r USING (source_file, landed_at)
  WHERE r.previous_landed_at IS NOT NULL
),
p AS (
  SELECT cur.*, old.v AS old_v
  FROM cur LEFT JOIN x old
    ON old.source_file = cur.source_file AND old.landed_at = cur.previous_landed_at
   AND old.sensor_id = cur.sensor_id AND old."timestamp" = cur."timestamp"
)
SELECT source_file, landed_at, previous_landed_at, count(*) AS readings,
       count(*) FILTER (old_v IS NOT NULL) AS matched,
       count(*) FILTER (old_v IS NOT NULL AND v IS DISTINCT FROM old_v) AS changed,
       avg(CASE WHEN old_v[1] > 0 AND NOT isnan(v[1] / old_v[1]) THEN v[1] / old_v[1] END) AS mean_ghi_ratio
FROM p GROUP BY source_file, landed_at, previous_landed_at
