-- uses: encoded_listings, fuel_vocabulary
SELECT listing_id, side, year, kms_driven, company_encoded, model_encoded,
    list_transform(known, lambda fuel: (fuel = fuel_type)::INT) AS fuel_flags,
    log_price
FROM (
    SELECT *, (SELECT list(v.fuel_type ORDER BY position) FROM fuel_vocabulary AS v) AS known
    FROM encoded_listings
)
