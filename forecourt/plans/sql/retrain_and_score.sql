-- uses: fitted_model, low_confidence_companies
SELECT request_id, company, model, year, kms_driven, fuel_type,
    CASE
        WHEN coalesce(company, '') = '' THEN 'invalid_company'
        WHEN coalesce(model, '') = '' THEN 'invalid_model'
        WHEN (year BETWEEN 1990 AND 2026) IS NOT TRUE THEN 'invalid_year'
        WHEN (kms_driven BETWEEN 0 AND 1000000) IS NOT TRUE THEN 'invalid_kms'
        WHEN fuel_effects[fuel_type] IS NULL THEN 'invalid_fuel_type'
    END AS error,
    CASE WHEN error IS NULL THEN exp(
        intercept + per_year * year + per_km * kms_driven + fuel_effects[fuel_type]
        + per_company * coalesce(c.encoded, f.global_mean)
        + per_model * coalesce(m.encoded, f.global_mean)
    ) - 1 END AS predicted_price,
    error IS NULL AND company IN (FROM low_confidence_companies) AS low_confidence
FROM valuation_requests
JOIN fitted_model AS f ON true
LEFT JOIN fit_target_encoders AS c ON c.encoder = 'company' AND c.category = company
LEFT JOIN fit_target_encoders AS m ON m.encoder = 'model' AND m.category = model
