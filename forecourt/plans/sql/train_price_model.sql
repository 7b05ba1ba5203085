-- uses: fitted_model, fuel_vocabulary
SELECT unnest([0, 1, 2, 3, 4]) AS position,
    unnest(['intercept', 'year', 'kms_driven', 'company_encoded', 'model_encoded']) AS feature,
    unnest([intercept, per_year, per_km, per_company, per_model]) AS coefficient
FROM fitted_model
UNION ALL
SELECT 4 + position, feature, fuel_effects[fuel_type] FROM fuel_vocabulary, fitted_model
