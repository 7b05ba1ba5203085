-- Every ad of every feed with its clean values and the rules that it fails.
-- uses: read_listing_files
WITH ads AS (
    SELECT 'scraped' AS feed, * FROM raw_listings
    UNION ALL BY NAME SELECT 'update' AS feed, * FROM listing_updates
    UNION ALL BY NAME SELECT 'export' AS feed, * FROM read_listing_files
), parsed AS (
    SELECT * EXCLUDE (name, year, price, kms_driven),
        name AS title, year AS raw_year, price AS raw_price, kms_driven AS raw_kms,
        array_to_string(string_split(name, ' ')[1:3], ' ') AS name,
        try_cast(regexp_extract(year, '^[0-9]+$') AS BIGINT) AS year,
        try_cast(regexp_extract(replace(price, ',', ''), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
            AS price,
        try_cast(regexp_extract(replace(kms_driven, ',', ''), '^([0-9]+)( |$)', 1) AS BIGINT)
            AS kms_driven
    FROM ads
), checked AS (
    SELECT *,
        regexp_extract_all(name, '[^\pZ\t-\r\x85]+') AS words,
        list_filter([
            CASE WHEN year IS NULL THEN 'invalid_year' END,
            CASE
                WHEN raw_price = 'Ask For Price' THEN 'ask_for_price'
                WHEN price IS NULL THEN 'invalid_price'
            END,
            CASE WHEN kms_driven IS NULL THEN 'invalid_kms' END,
            CASE WHEN fuel_type IS NULL THEN 'missing_fuel_type' END,
            CASE WHEN fuel_type = 'LPG' THEN 'rare_fuel_type' END
        ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM parsed
)
SELECT * EXCLUDE (words),
    failed_rules[1] AS reason,
    coalesce(CASE WHEN company = 'Maruti' THEN words[3] END, words[2], words[1]) AS model
FROM checked
