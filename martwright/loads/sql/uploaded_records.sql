-- The records of the accepted uploads, with their fields in the order of the staging table.
WITH records AS (
    SELECT folder, file_name, kind, file_date, [list_position(records[1], name) FOR name IN wanted] AS places,
        unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM {parsed_uploads} WHERE status = 'staged'
)
SELECT folder, file_name, kind, file_date, position, [nullif(record[place], '') FOR place IN places] AS fields
FROM records WHERE position > 1
