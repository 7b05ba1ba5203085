-- uses: train_listings
WITH others AS (
    SELECT listing_id, fold,
        avg(price) OVER market AS market_mean,
        sum(price) FILTER (company IS NOT NULL) OVER maker AS company_sum,
        count(company) OVER maker AS company_rows,
        sum(price) FILTER (model IS NOT NULL) OVER line AS model_sum,
        count(model) OVER line AS model_rows
    FROM train_listings
    WINDOW market AS (ORDER BY fold RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE GROUP),
        maker AS (
            PARTITION BY company ORDER BY fold
            RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE GROUP
        ),
        line AS (
            PARTITION BY model ORDER BY fold
            RANGE BETWEEN 4 PRECEDING AND 4 FOLLOWING EXCLUDE GROUP
        )
)
SELECT listing_id, fold,
    (coalesce(company_sum, 0) + 10 * market_mean) / (company_rows + 10) AS company_encoded,
    (coalesce(model_sum, 0) + 10 * market_mean) / (model_rows + 10) AS model_encoded
FROM others
