WITH y AS (SELECT site_id, year, month, avg(ghi) AS avg_ghi FROM daylight GROUP BY site_id, year, month)
SELECT site_id, year, month, avg_ghi,
       avg(avg_ghi) OVER (PARTITION BY site_id, month) AS climatology_ghi,
       avg_ghi - avg(avg_ghi) OVER (PARTITION BY site_id, month) AS anomaly,
       count(avg_ghi) OVER (PARTITION BY site_id, month) AS years
FROM y
