-- uses: scraped_ads
SELECT r.* REPLACE (a.kms_driven AS kms_driven)
FROM raw_listings AS r JOIN scraped_ads AS a USING (listing_id)
WHERE a.kms_driven IS NOT NULL
