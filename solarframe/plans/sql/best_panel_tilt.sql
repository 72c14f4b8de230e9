WITH sun AS (
  SELECT p.site_id, "month" AS m, "hour" AS h, ghi, dni, dhi, surface_albedo, radians(abs(latitude)) AS f,
         radians(if(latitude < 0, -1, 1) * 23.45 * sin(radians(360 * (284 + dayofyear("timestamp")) / 365))) AS d,
         radians(15 * ("hour" + "minute" / 60 + longitude / 15 - utc_offset_hours - 12)) AS w
  FROM newest_rows p JOIN sites s ON p.site_id = s.site_id
  WHERE CAST(ghi AS VARCHAR) <> 'nan' AND CAST(dni AS VARCHAR) <> 'nan' AND CAST(dhi AS VARCHAR) <> 'nan'
    AND CAST(surface_albedo AS VARCHAR) <> 'nan'
), panels AS (
  SELECT tilt_deg, radians(tilt_deg) AS b FROM (SELECT CAST(unnest(range(0, 91, 5)) AS INTEGER) AS tilt_deg)
), cells AS (
  SELECT site_id, tilt_deg, m, h,
         avg(dni * greatest(0, sin(d) * sin(f - b) + cos(d) * cos(f - b) * cos(w))
             + dhi * (1 + cos(b)) / 2 + ghi * surface_albedo * (1 - cos(b)) / 2) AS received
  FROM sun CROSS JOIN panels GROUP BY ALL
), means AS (
  SELECT site_id, tilt_deg, avg(received) AS avg_irradiance FROM cells GROUP BY site_id, tilt_deg
), ranked AS (
  SELECT *, max(avg_irradiance) OVER (PARTITION BY site_id) AS top FROM means
)
SELECT site_id, tilt_deg, avg_irradiance,
       tilt_deg = min(CASE WHEN avg_irradiance >= top - 1e-9 THEN tilt_deg END) OVER (PARTITION BY site_id) AS is_best
FROM ranked
