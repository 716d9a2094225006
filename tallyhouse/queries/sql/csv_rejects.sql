SELECT file_name, line,
       CASE WHEN NOT accepted THEN 'bad_header'
            WHEN NOT well_formed THEN 'bad_quote'
            WHEN len(fields) < 12 THEN 'too_few_fields'
            WHEN len(fields) > 12 THEN 'too_many_fields' END AS reason
FROM $split_lines
WHERE line <> '' AND reason IS NOT NULL
