SELECT * EXCLUDE ("timestamp"),
       CASE WHEN "timestamp" IS NULL THEN 'timestamp' ELSE 'irradiance' END AS reason
FROM assembled
WHERE "timestamp" IS NULL OR NOT coalesce(ghi >= 0 AND dni >= 0 AND dhi >= 0, false)
