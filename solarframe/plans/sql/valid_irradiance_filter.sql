SELECT site_id, sensor_id, source_file, landed_at, dhi, dni, ghi FROM readings WHERE ghi >= 0 AND dni >= 0 AND dhi >= 0
