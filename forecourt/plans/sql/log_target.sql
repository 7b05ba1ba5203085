-- uses: prepare_listings
SELECT listing_id, price, CASE WHEN price >= 0 THEN ln(1 + price::DOUBLE) END AS log_price
FROM prepare_listings
