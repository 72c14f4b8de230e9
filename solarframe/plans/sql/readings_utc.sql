SELECT p.site_id, sensor_id, source_file, landed_at, "timestamp",
       timezone('UTC', "timestamp" - to_hours(utc_offset_hours)) AS utc_time, ghi, temperature
FROM prepared p JOIN sites s ON p.site_id = s.site_id
