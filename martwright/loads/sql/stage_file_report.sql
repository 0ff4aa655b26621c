SELECT folder, file_name, kind, status, CASE WHEN status = 'staged' THEN len(records) - 1 ELSE 0 END AS staged_rows
FROM {parsed_uploads}
