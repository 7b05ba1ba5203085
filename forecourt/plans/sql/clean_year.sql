-- uses: scraped_ads
SELECT r.* REPLACE (a.year AS year)
FROM raw_listings AS r JOIN scraped_ads AS a USING (listing_id)
WHERE a.year IS NOT NULL
