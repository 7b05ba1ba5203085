-- uses: valued_listings
SELECT company, model,
    (row_number() OVER (PARTITION BY company, model ORDER BY price_ratio, listing_id))::INT
        AS place,
    listing_id, price, predicted_price, price_ratio
FROM valued_listings
WHERE NOT low_confidence AND price_ratio >= 0.3 AND price_ratio < 1
QUALIFY place <= 3
