-- uses: scraped_ads
SELECT listing_id, reason, failed_rules, title AS name, company,
    raw_year AS year, raw_price AS price, raw_kms AS kms_driven, fuel_type
FROM scraped_ads
WHERE reason IS NOT NULL
