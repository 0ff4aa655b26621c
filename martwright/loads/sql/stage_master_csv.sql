SELECT folder, file_name,
    fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4, fields[5] AS field_5
FROM {uploaded_records} WHERE file_date IS NULL
