SELECT site_id, month, count(*) AS readings, sum(dhi) / sum(ghi) AS diffuse_fraction
FROM daylight WHERE dhi IS NOT NULL AND CAST(dhi AS VARCHAR) <> 'nan'
GROUP BY site_id, month
