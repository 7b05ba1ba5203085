-- uses: valued_listings
SELECT listing_id, price, error, predicted_price, price_ratio, low_confidence FROM valued_listings
