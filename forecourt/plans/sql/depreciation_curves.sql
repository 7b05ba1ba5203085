-- uses: prepare_listings
SELECT *,
    median_price / first(median_price) OVER (PARTITION BY company, model ORDER BY age)
        AS retained_share
FROM (
    SELECT company, model, (2026 - year)::INT AS age, count(*) AS listings,
        median(price::DOUBLE) AS median_price, median(kms_driven::DOUBLE) AS median_kms
    FROM prepare_listings
    WHERE company IS NOT NULL AND model IS NOT NULL AND year BETWEEN 1990 AND 2026 AND price > 0
    GROUP BY ALL
)
