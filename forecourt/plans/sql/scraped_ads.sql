-- The judged ads of raw_listings.
-- uses: judged_ads
SELECT * FROM judged_ads WHERE feed = 'scraped'
