-- The records of well-formed CSV files, with missing values as nulls.
-- uses: csv_headers
SELECT feed, file_id, record_no, header,
    list_transform(fields, lambda field: CASE WHEN field NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN field END) AS fields
FROM csv_lines JOIN csv_headers USING (feed, file_id)
WHERE record_no > 0 AND NOT malformed
