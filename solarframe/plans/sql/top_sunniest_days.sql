WITH d AS (SELECT site_id, CAST("timestamp" AS DATE) AS day, avg(ghi) AS avg_ghi FROM daylight GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY avg_ghi DESC, day) AS k FROM d)
SELECT site_id, CAST(k AS INTEGER) AS day_rank, day, avg_ghi FROM r WHERE k <= 5
