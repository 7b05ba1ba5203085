-- uses: csv_records
SELECT file_id, record_no,
    fields[list_position(header, 'company')] AS company,
    numbers[list_position(header, 'year')] AS year,
    numbers[list_position(header, 'Price')] AS price,
    numbers[list_position(header, 'kms_driven')] AS kms_driven,
    fields[list_position(header, 'fuel_type')] AS fuel_type
FROM (
    SELECT *,
        list_transform(fields, lambda f: try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT))
            AS numbers
    FROM csv_records
)
WHERE feed = 'trusted' AND list_has_all(header, ['company', 'year', 'Price', 'kms_driven'])
