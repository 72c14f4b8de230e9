SELECT site_id, sensor_id, source_file, year, month, day, hour, minute, "timestamp" FROM assembled
