-- uses: offered_models, prepare_listings
SELECT company, model,
    CASE WHEN count(listing_id) = 0 THEN 'no_listings' ELSE 'not_offered' END AS gap,
    count(listing_id) AS listings,
    company IN (SELECT company FROM read_catalog WHERE is_current) AS company_offered
FROM (
    SELECT company, model, listing_id FROM prepare_listings
    UNION ALL SELECT company, model, NULL FROM offered_models
)
WHERE company IS NOT NULL AND model IS NOT NULL
GROUP BY company, model
HAVING count(listing_id) IN (0, count(*))
