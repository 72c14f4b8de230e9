SELECT site_id, count(*) AS "rows",
       count(*) FILTER ("timestamp" IS NULL) AS invalid_timestamp,
       count(*) FILTER ("timestamp" IS NOT NULL AND NOT coalesce(ghi >= 0 AND dni >= 0 AND dhi >= 0, false)) AS invalid_irradiance,
       count(*) FILTER ("timestamp" IS NOT NULL AND coalesce(ghi >= 0 AND dni >= 0 AND dhi >= 0, false)) AS kept
FROM assembled GROUP BY site_id
