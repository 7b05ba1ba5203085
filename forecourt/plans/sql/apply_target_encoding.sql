-- uses: fit_target_encoders
SELECT DISTINCT request_id,
    coalesce(c.encoded, (SELECT avg(price) FROM train_listings)) AS company_encoded,
    coalesce(m.encoded, (SELECT avg(price) FROM train_listings)) AS model_encoded,
    c.encoded IS NOT NULL AS company_known, m.encoded IS NOT NULL AS model_known
FROM valuation_requests
LEFT JOIN fit_target_encoders AS c ON c.encoder = 'company' AND c.category = company
LEFT JOIN fit_target_encoders AS m ON m.encoder = 'model' AND m.category = model
