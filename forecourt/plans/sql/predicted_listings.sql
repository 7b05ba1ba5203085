-- Both sides of the split with the predictions of the freshly trained model.
-- uses: fitted_model
SELECT l.*,
    intercept + per_year * year + per_km * kms_driven + per_company * company_encoded
        + per_model * model_encoded + coalesce(fuel_effects[fuel_type], 0) AS fitted,
    exp(fitted) - 1 AS predicted_price,
    price - predicted_price AS residual
FROM encoded_listings AS l, fitted_model
