-- uses: valued_listings
SELECT listing_id, fitted, exp(fitted) - 1 AS predicted_price FROM valued_listings
