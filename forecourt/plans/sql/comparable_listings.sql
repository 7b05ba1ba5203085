-- uses: prepare_listings
SELECT request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY abs(l.kms_driven - r.kms_driven), listing_id
    ))::INT AS place,
    listing_id, abs(l.kms_driven - r.kms_driven) AS kms_gap, price
FROM (SELECT DISTINCT * FROM valuation_requests WHERE kms_driven BETWEEN 0 AND 1000000) AS r
JOIN prepare_listings AS l USING (company, model, year, fuel_type)
QUALIFY place <= 5
