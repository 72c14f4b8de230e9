SELECT site_id, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan') AS daytime_readings,
       max(CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' THEN ghi END) AS max_ghi,
       avg(ghi) FILTER (ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan') AS avg_daytime_ghi,
       min(CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END) AS min_temperature,
       max(CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END) AS max_temperature
FROM prepared GROUP BY site_id, CAST("timestamp" AS DATE)
