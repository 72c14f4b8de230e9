SELECT site_id, hour, count(*) AS readings,
       avg(CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' THEN ghi END) AS avg_ghi,
       avg(CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END) AS avg_temperature,
       avg(CASE WHEN CAST(relative_humidity AS VARCHAR) <> 'nan' THEN relative_humidity END) AS avg_relative_humidity
FROM prepared GROUP BY site_id, hour
