WITH lines AS (
  SELECT DISTINCT line_id, l.sensor_id, timezone('UTC', logged_at) AS logged, ghi, radians(latitude) AS f, longitude
  FROM logger_readings l JOIN sensors s ON l.sensor_id = s.sensor_id JOIN sites p ON s.site_id = p.site_id
  WHERE ghi >= 0 AND CAST(ghi AS VARCHAR) <> 'nan'
), shifted AS (
  SELECT *, logged - to_minutes(shift) AS t
  FROM lines CROSS JOIN (SELECT CAST(unnest(range(-180, 181, 15)) AS INTEGER) AS shift)
), angles AS (
  SELECT *, radians(23.45 * sin(radians(360 * (284 + dayofyear(t)) / 365))) AS d,
         radians(15 * (epoch(t - date_trunc('day', t)) / 3600 + longitude / 15 - 12)) AS w
  FROM shifted
), heights AS (
  SELECT *, greatest(0, sin(f) * sin(d) + cos(f) * cos(d) * cos(w)) AS h FROM angles
), fits AS (
  SELECT sensor_id, shift, count(*) AS n,
         CASE WHEN min(ghi) < max(ghi) AND min(h) < max(h) THEN corr(ghi, h) END AS r
  FROM heights GROUP BY sensor_id, shift
), ranked AS (
  SELECT *, max(r) OVER (PARTITION BY sensor_id) AS best FROM fits
)
SELECT sensor_id, max(n) AS readings,
       arg_min(shift, abs(shift) * 2 + CAST(shift > 0 AS INTEGER)) FILTER (r >= best - 1e-9) AS offset_minutes,
       max(r) AS correlation
FROM ranked GROUP BY sensor_id
