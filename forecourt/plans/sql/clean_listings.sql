-- uses: prepare_listings
SELECT * FROM prepare_listings
