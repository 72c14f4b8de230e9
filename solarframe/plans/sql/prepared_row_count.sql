SELECT count(*) AS rows_processed FROM prepared
