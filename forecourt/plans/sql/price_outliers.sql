-- uses: prepare_listings
SELECT listing_id, company, model, price,
    count(*) OVER car AS peers, median(price::DOUBLE) OVER car AS median_price,
    CASE
        WHEN price > 5 * median_price THEN 'high'
        WHEN 5 * price::DOUBLE < median_price THEN 'low'
    END AS direction
FROM prepare_listings
WHERE company IS NOT NULL AND model IS NOT NULL
WINDOW car AS (PARTITION BY company, model)
QUALIFY peers >= 5 AND median_price > 0 AND direction IS NOT NULL
