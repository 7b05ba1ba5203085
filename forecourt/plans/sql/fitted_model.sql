-- One row: intercept, slopes, a map of fuel effects that sum to zero, and the global mean.
-- uses: fitted_slopes
WITH levels AS (
    SELECT fuel_type,
        avg(log_price - per_year * year - per_km * kms_driven
            - per_company * company_encoded - per_model * model_encoded) AS level
    FROM encoded_listings, fitted_slopes
    WHERE side = 'train'
    GROUP BY fuel_type
), fuels AS (
    SELECT intercept, map_from_entries(list((fuel_type, level - intercept))) AS fuel_effects
    FROM (SELECT *, avg(level) OVER () AS intercept FROM levels)
    GROUP BY intercept
)
SELECT *, (SELECT avg(price) FROM train_listings) AS global_mean FROM fuels, fitted_slopes
