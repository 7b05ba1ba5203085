-- uses: low_confidence_companies
SELECT request_id, company,
    coalesce(company IN (FROM low_confidence_companies), false) AS low_confidence
FROM valuation_requests
