WITH clearness AS (
  SELECT site_id, latitude, longitude, CAST(hour_start AS DATE) AS d, sum(h.ghi) / sum(clearsky_ghi) AS k
  FROM hourly_series h JOIN sites USING (site_id)
  WHERE h.ghi IS NOT NULL AND clearsky_ghi IS NOT NULL
  GROUP BY ALL HAVING sum(clearsky_ghi) > 0
), near AS (
  SELECT s.site_id, d, k,
         greatest(1, 2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(s.latitude - c.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(s.longitude - c.longitude) / 2), 2)
         )))) AS km
  FROM sites s CROSS JOIN clearness c
), usual AS (
  SELECT site_id, d, sum(k / (km * km)) / sum(1 / (km * km)) AS k FROM near WHERE km <= 1000 GROUP BY site_id, d
), sun AS (
  SELECT site_id, hour_start, ghi, CAST(hour_start AS DATE) AS d,
         radians(abs(latitude)) AS f,
         radians(if(latitude < 0, -1, 1) * 23.45 * sin(radians(360 * (284 + dayofyear(hour_start)) / 365))) AS s,
         radians(15 * (hour(hour_start) + 0.5 + longitude / 15 - utc_offset_hours - 12)) AS w
  FROM hourly_series JOIN sites USING (site_id)
), heights AS (
  SELECT *, sin(s) * sin(f) + cos(s) * cos(f) * cos(w) AS h FROM sun
), filled AS (
  SELECT a.site_id, hour_start, ghi,
         CASE WHEN h <= 0 THEN 0 ELSE k * 1098 * h * exp(-0.057 / h) END AS estimate
  FROM heights a LEFT JOIN usual u ON a.site_id = u.site_id AND a.d = u.d
)
SELECT site_id, hour_start, coalesce(ghi, estimate) AS ghi,
       CASE WHEN ghi IS NOT NULL THEN 'measured' WHEN estimate IS NOT NULL THEN 'estimated' ELSE 'missing' END AS source
FROM filled
