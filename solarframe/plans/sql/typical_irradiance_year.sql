WITH days AS (
  SELECT site_id, year(hour_start) AS y, month(hour_start) AS m, day(hour_start) AS d, round(avg(ghi), 6) AS v
  FROM hourly_series GROUP BY ALL HAVING avg(ghi) IS NOT NULL
), distances AS (
  SELECT a.site_id, a.m, a.y, avg(abs(
           (SELECT avg(CAST(b.v <= a.v AS INTEGER)) FROM days b WHERE b.site_id = a.site_id AND b.m = a.m AND b.y = a.y)
         - (SELECT avg(CAST(b.v <= a.v AS INTEGER)) FROM days b WHERE b.site_id = a.site_id AND b.m = a.m))) AS distance
  FROM days a GROUP BY ALL
), typical AS (
  SELECT site_id, m, min(y) AS y
  FROM (SELECT *, min(distance) OVER (PARTITION BY site_id, m) AS closest FROM distances)
  WHERE distance <= closest + 1e-9 GROUP BY ALL
)
SELECT h.site_id, m AS "month", day(hour_start) AS "day", hour(hour_start) AS "hour", y AS source_year,
       ghi, dni, dhi, temperature, relative_humidity, wind_speed
FROM hourly_series h JOIN typical t ON h.site_id = t.site_id AND month(hour_start) = m AND year(hour_start) = y
