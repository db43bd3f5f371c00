SELECT DISTINCT * EXCLUDE (file_date, source_file_path, inserted_at)
FROM raw_despachos
