SELECT file_path AS source_file, landed_at, regexp_replace(content, '^\x{FEFF}', '') AS text
FROM export_files WHERE ends_with(file_path, '.csv') AND NOT contains(file_path, '/')
