-- uses: saved_quotes
SELECT request_id, company, model, year, kms_driven, fuel_type,
    error, predicted_price, low_confidence
FROM saved_quotes
WHERE feed = 'request' AND recency = 1
