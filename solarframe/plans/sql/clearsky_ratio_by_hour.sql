SELECT site_id, hour, count(*) AS readings, sum(ghi) / sum(clearsky_ghi) AS ghi_over_clearsky,
       avg(ghi / clearsky_ghi) AS mean_reading_ratio
FROM daylight WHERE clearsky_ghi IS NOT NULL AND CAST(clearsky_ghi AS VARCHAR) <> 'nan' AND clearsky_ghi > 0
GROUP BY site_id, hour
