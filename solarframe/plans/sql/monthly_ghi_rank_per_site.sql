WITH m AS (SELECT site_id, month, avg(ghi) AS avg_ghi FROM daylight GROUP BY site_id, month)
SELECT site_id, month, avg_ghi,
       CAST(rank() OVER (PARTITION BY site_id ORDER BY avg_ghi DESC NULLS LAST) AS INTEGER) AS ghi_rank
FROM m
