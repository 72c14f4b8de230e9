SELECT site_id, month, count(*) AS readings, sum(ghi) / sum(clearsky_ghi) AS clearness_index
FROM daylight WHERE clearsky_ghi IS NOT NULL AND CAST(clearsky_ghi AS VARCHAR) <> 'nan' AND clearsky_ghi > 0
GROUP BY site_id, month
