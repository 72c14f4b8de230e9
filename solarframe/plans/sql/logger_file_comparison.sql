WITH placed AS (
  SELECT sensor_id, timezone('UTC', "timestamp" - to_hours(utc_offset_hours)) AS utc_time, landed_at, ghi
  FROM prepared p JOIN sites s ON p.site_id = s.site_id
), files AS (
  SELECT * FROM placed QUALIFY row_number() OVER (PARTITION BY sensor_id, utc_time ORDER BY landed_at DESC, ghi) = 1
), lines AS (
  SELECT DISTINCT line_id, sensor_id, logged_at, ghi FROM logger_readings
)
SELECT line_id, l.sensor_id, logged_at, l.ghi AS logger_ghi, f.utc_time AS file_time,
       CAST(floor((epoch_us(logged_at) - epoch_us(f.utc_time)) / 1e6) AS BIGINT) AS age_seconds,
       f.ghi AS file_ghi,
       CASE WHEN l.ghi >= 0 AND CAST(l.ghi AS VARCHAR) <> 'nan' AND CAST(f.ghi AS VARCHAR) <> 'nan' THEN l.ghi - f.ghi END
         AS ghi_difference
FROM lines l ASOF LEFT JOIN files f ON l.sensor_id = f.sensor_id AND l.logged_at >= f.utc_time
