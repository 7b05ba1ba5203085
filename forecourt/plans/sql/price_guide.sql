-- uses: offered_models, low_confidence_companies
WITH current AS (
    SELECT *, map(feature_columns, coefficients) AS weights, unnest(fuel_types) AS fuel_type
    FROM saved_models
    WHERE model_version = (SELECT max(model_version) FROM saved_models)
), cars AS (
    FROM offered_models, current, range(1990, 2027) AS r(year) WHERE company <> '' AND model <> ''
)
SELECT company, model, year, fuel_type,
    exp(intercept + weights['year'] * year + weights['kms_driven'] * 40000
        + weights['company_encoded'] * coalesce(c.encoded, global_mean)
        + weights['model_encoded'] * coalesce(m.encoded, global_mean)
        + weights['fuel_' || fuel_type]) - 1 AS predicted_price,
    company IN (FROM low_confidence_companies) AS low_confidence
FROM cars
LEFT JOIN saved_encodings AS c
    ON c.model_version = cars.model_version AND c.encoder = 'company' AND c.category = company
LEFT JOIN saved_encodings AS m
    ON m.model_version = cars.model_version AND m.encoder = 'model' AND m.category = model
