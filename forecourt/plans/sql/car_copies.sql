-- How often each car occurs among the clean, the trusted and the LPG listings.
-- uses: scraped_ads
SELECT company, year, price, kms_driven,
    count(*) FILTER (side = 'clean') AS clean_rows,
    count(*) FILTER (side = 'trusted') AS trusted_rows,
    count(*) FILTER (side = 'rare_fuel_type') AS lpg_rows
FROM (
    SELECT company, year, price, kms_driven, coalesce(reason, 'clean') AS side FROM scraped_ads
    UNION ALL SELECT company, year, price, kms_driven, 'trusted' FROM trusted_listings
)
GROUP BY ALL
