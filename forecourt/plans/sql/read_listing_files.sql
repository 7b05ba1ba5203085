-- uses: csv_records
SELECT file_id, record_no,
    fields[list_position(header, 'name')] AS name,
    fields[list_position(header, 'company')] AS company,
    fields[list_position(header, 'year')] AS year,
    fields[list_position(header, 'Price')] AS price,
    fields[list_position(header, 'kms_driven')] AS kms_driven,
    fields[list_position(header, 'fuel_type')] AS fuel_type
FROM csv_records
WHERE feed = 'listing'
    AND list_has_all(header, ['name', 'company', 'year', 'Price', 'kms_driven', 'fuel_type'])
