-- The header of every CSV file that has one, and whether the file is malformed.
-- uses: csv_lines
SELECT feed, file_id,
    arg_min(fields, record_no) AS header,
    bool_or(unclosed) OR max(len(fields)) > len(arg_min(fields, record_no)) AS malformed
FROM csv_lines
GROUP BY feed, file_id
