WITH f AS (
  SELECT *, CAST(regexp_extract(source_file, 'readings_(\d{4})-(\d{2})\.csv$', 1) AS INTEGER) AS fy,
            CAST(regexp_extract(source_file, 'readings_(\d{4})-(\d{2})\.csv$', 2) AS INTEGER) AS fm
  FROM prepared
), o AS (
  SELECT * FROM f
  WHERE epoch_us(landed_at) <= (date_diff('day', DATE '1970-01-01', CAST(make_date(fy, fm, 1) + INTERVAL 1 MONTH AS DATE)) + 6) * 86400000000
), lf AS (
  SELECT * FROM f WHERE (source_file, landed_at) IN (SELECT (source_file, max(landed_at)) FROM f GROUP BY source_file)
), lo AS (
  SELECT * FROM o WHERE (source_file, landed_at) IN (SELECT (source_file, max(landed_at)) FROM o GROUP BY source_file)
), sf AS (
  SELECT year, month, count(*) FILTER (ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan') AS final_readings,
         avg(ghi) FILTER (ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan') AS avg_ghi_final
  FROM lf GROUP BY year, month
), so AS (
  SELECT year, month, count(*) FILTER (ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan') AS on_time_readings,
         avg(ghi) FILTER (ghi > 0 AND CAST(ghi AS VARCHAR) <> 'nan') AS avg_ghi_on_time
  FROM lo GROUP BY year, month
)
SELECT sf.year, sf.month, coalesce(so.on_time_readings, 0) AS on_time_readings, final_readings,
       avg_ghi_on_time, avg_ghi_final, avg_ghi_final - avg_ghi_on_time AS ghi_shift
FROM sf LEFT JOIN so ON sf.year = so.year AND sf.month = so.month
