SELECT table_name, line_id, file_date, key_value, reason,
    CASE WHEN reason = 'malformed' THEN malformed_column END AS bad_column
FROM {judged_fact_lines} WHERE reason IS NOT NULL
