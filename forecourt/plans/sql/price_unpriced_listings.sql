-- uses: saved_quotes
SELECT listing_id, company, model, year, kms_driven, fuel_type,
    error, predicted_price, low_confidence
FROM saved_quotes
WHERE feed = 'scraped' AND failed_rules = ['ask_for_price'] AND recency = 1
