SELECT site_id, month, count(*) AS daytime_readings,
       count(*) FILTER (clearsky_ghi IS NOT NULL AND CAST(clearsky_ghi AS VARCHAR) <> 'nan' AND clearsky_ghi < ghi) AS exceedances,
       count(*) FILTER (clearsky_ghi IS NOT NULL AND CAST(clearsky_ghi AS VARCHAR) <> 'nan' AND clearsky_ghi < ghi) / count(*) AS share
FROM daylight GROUP BY site_id, month
