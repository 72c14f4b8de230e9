SELECT site_id, year, month, count(*) AS readings,
       avg(ghi) AS avg_ghi, max(ghi) AS max_ghi,
       avg(CASE WHEN CAST(temperature AS VARCHAR) <> 'nan' THEN temperature END) AS avg_temperature
FROM daylight GROUP BY site_id, year, month
