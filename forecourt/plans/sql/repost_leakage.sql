-- uses: predicted_listings
WITH typed AS (
    SELECT p.side, p.price, p.residual, p.log_price, p.fitted,
        bool_or(p.side = 'train') OVER (
            PARTITION BY r.name, r.company, r.year, r.price, r.kms_driven, r.fuel_type
        ) AS leaked
    FROM predicted_listings AS p JOIN raw_listings AS r USING (listing_id)
)
SELECT subset, count(price) AS test_rows, avg(abs(residual)) AS mae,
    sqrt(avg(residual ** 2)) AS rmse,
    CASE
        WHEN test_rows < 2 THEN NULL
        WHEN min(price) = max(price) THEN (rmse = 0)::DOUBLE
        ELSE 1 - avg(residual ** 2) / var_pop(price)
    END AS r2,
    CASE
        WHEN test_rows < 2 OR min(price) = max(price) THEN r2
        ELSE 1 - avg((log_price - fitted) ** 2) / var_pop(log_price)
    END AS r2_log
FROM (VALUES ('all'), ('leaked'), ('not_leaked')) AS subsets (subset)
LEFT JOIN typed ON side = 'test' AND subset IN ('all', if(leaked, 'leaked', 'not_leaked'))
GROUP BY subset
