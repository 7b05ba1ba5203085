-- uses: scraped_ads
SELECT r.* REPLACE (a.price AS price)
FROM raw_listings AS r JOIN scraped_ads AS a USING (listing_id)
WHERE a.price IS NOT NULL
