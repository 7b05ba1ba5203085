-- The predictions for the held-out listings.
-- uses: predicted_listings
SELECT * FROM predicted_listings WHERE side = 'test'
