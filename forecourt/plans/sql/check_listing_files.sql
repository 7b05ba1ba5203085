-- uses: judged_ads
WITH contents AS (
    SELECT file_id, count(*) AS size, min(record_no) FILTER (reason = 'invalid_price') AS first_bad
    FROM judged_ads
    GROUP BY file_id
), files AS (
    SELECT file_id, size, first_bad,
        list_sort(list_filter(
            ['name', 'company', 'year', 'Price', 'kms_driven', 'fuel_type'],
            lambda required: NOT list_contains(coalesce(header, []), required)
        )) AS absent,
        CASE
            WHEN malformed THEN 'malformed'
            WHEN len(absent) > 0 THEN 'missing_columns'
            WHEN first_bad IS NOT NULL THEN 'bad_price'
            ELSE 'accepted'
        END AS verdict
    FROM listing_files
    LEFT JOIN (SELECT * FROM csv_headers WHERE feed = 'listing') USING (file_id)
    LEFT JOIN contents USING (file_id)
)
SELECT file_id, verdict,
    CASE WHEN verdict = 'missing_columns' THEN absent ELSE [] END AS missing_columns,
    CASE WHEN verdict IN ('bad_price', 'accepted') THEN coalesce(size, 0) END AS records,
    first_bad AS first_bad_record
FROM files
