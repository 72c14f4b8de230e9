WITH m AS (SELECT site_id, month, avg(ghi) AS avg_ghi FROM daylight GROUP BY site_id, month),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY avg_ghi DESC NULLS LAST, month) AS k FROM m)
SELECT site_id, month, avg_ghi FROM r WHERE k = 1
