-- uses: request_quotes
WITH parts AS (
    SELECT request_id,
        intercept + weights['year'] * 2015 + weights['kms_driven'] * 40000
            + (weights['company_encoded'] + weights['model_encoded']) * global_mean AS base,
        [
            weights['year'] * (year - 2015),
            weights['kms_driven'] * (kms_driven - 40000),
            weights['company_encoded'] * coalesce(company_encoded - global_mean, 0),
            weights['model_encoded'] * coalesce(model_encoded - global_mean, 0),
            weights['fuel_' || fuel_type]
        ] AS effects,
        list_transform(effects, lambda effect: abs(effect)) AS sizes
    FROM request_quotes
    WHERE recency = 1 AND error IS NULL
)
SELECT request_id, exp(base) - 1 AS base_price,
    exp(effects[1]) AS year_factor, exp(effects[2]) AS kms_factor,
    exp(effects[3]) AS company_factor, exp(effects[4]) AS model_factor,
    exp(effects[5]) AS fuel_factor,
    ['year', 'kms', 'company', 'model', 'fuel'][list_position(sizes, list_max(sizes))]
        AS main_driver
FROM parts
