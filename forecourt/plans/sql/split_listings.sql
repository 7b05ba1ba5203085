-- uses: sided_listings
SELECT listing_id, side FROM sided_listings
