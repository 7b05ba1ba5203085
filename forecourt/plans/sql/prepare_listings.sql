-- uses: scraped_ads
SELECT listing_id, name, company, year, price, kms_driven, fuel_type, model, posted_at
FROM scraped_ads
WHERE reason IS NULL
