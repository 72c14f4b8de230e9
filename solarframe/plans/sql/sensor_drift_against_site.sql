WITH latest AS (
  SELECT sensor_id, "timestamp",
         arg_max(site_id, (landed_at, site_id, ghi)) AS site_id, arg_max(ghi, (landed_at, site_id, ghi)) AS ghi
  FROM prepared GROUP BY sensor_id, "timestamp"
), l AS (
  SELECT * FROM latest WHERE ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan'
), t AS (
  SELECT site_id, "timestamp", count(*) AS n, sum(ghi) AS s FROM l GROUP BY site_id, "timestamp"
)
SELECT l.sensor_id, l.site_id, CAST(year(l."timestamp") AS INTEGER) AS year, CAST(month(l."timestamp") AS INTEGER) AS month,
       count(*) AS shared_times, avg(ghi) AS sensor_avg_ghi, avg((s - ghi) / (n - 1)) AS others_avg_ghi,
       avg(ghi) / avg((s - ghi) / (n - 1)) AS ratio
FROM l JOIN t ON l.site_id = t.site_id AND l."timestamp" = t."timestamp"
WHERE n >= 2
GROUP BY 1, 2, 3, 4
