-- Every request and every judged ad, checked and priced by every saved model.
-- uses: judged_ads, low_confidence_companies
WITH cars AS (
    SELECT 'request' AS feed, * FROM valuation_requests
    UNION ALL BY NAME
    SELECT feed, listing_id, update_id, changed_at, withdrawn, failed_rules, price,
        company, model, year, kms_driven, fuel_type
    FROM judged_ads
    WHERE feed <> 'export'
), versions AS (
    SELECT *, map(feature_columns, coefficients) AS weights,
        row_number() OVER (ORDER BY model_version DESC) AS recency
    FROM saved_models
)
SELECT cars.*, v.model_version, v.saved_at, v.recency, v.intercept, v.weights, v.global_mean,
    c.encoded AS company_encoded, m.encoded AS model_encoded,
    CASE
        WHEN coalesce(company, '') = '' THEN 'invalid_company'
        WHEN coalesce(model, '') = '' THEN 'invalid_model'
        WHEN (year BETWEEN 1990 AND 2026) IS NOT TRUE THEN 'invalid_year'
        WHEN (kms_driven BETWEEN 0 AND 1000000) IS NOT TRUE THEN 'invalid_kms'
        WHEN list_contains(fuel_types, fuel_type) IS NOT TRUE THEN 'invalid_fuel_type'
    END AS error,
    intercept + weights['year'] * year + weights['kms_driven'] * kms_driven
        + weights['company_encoded'] * coalesce(c.encoded, global_mean)
        + weights['model_encoded'] * coalesce(m.encoded, global_mean)
        + coalesce(weights['fuel_' || fuel_type], 0) AS fitted,
    CASE WHEN error IS NULL THEN exp(fitted) - 1 END AS predicted_price,
    error IS NULL AND company IN (FROM low_confidence_companies) AS low_confidence
FROM cars
JOIN versions AS v ON true
LEFT JOIN saved_encodings AS c
    ON c.model_version = v.model_version AND c.encoder = 'company' AND c.category = company
LEFT JOIN saved_encodings AS m
    ON m.model_version = v.model_version AND m.encoder = 'model' AND m.category = model
