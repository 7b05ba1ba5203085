-- uses: prepare_listing_files
SELECT file_id, verdict, records, count(record_no) AS loaded_rows,
    CASE WHEN verdict = 'accepted' THEN records - loaded_rows END AS dropped_rows
FROM check_listing_files LEFT JOIN prepare_listing_files USING (file_id)
GROUP BY file_id, verdict, records
