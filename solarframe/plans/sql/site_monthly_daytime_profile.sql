SELECT site_id, month, count(*) AS readings,
       avg(CASE WHEN CAST(ghi AS VARCHAR) <> 'nan' THEN ghi END) AS avg_ghi,
       avg(CASE WHEN CAST(dni AS VARCHAR) <> 'nan' THEN dni END) AS avg_dni,
       avg(CASE WHEN CAST(dhi AS VARCHAR) <> 'nan' THEN dhi END) AS avg_dhi,
       avg(CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END) AS avg_temperature
FROM daylight GROUP BY site_id, month
