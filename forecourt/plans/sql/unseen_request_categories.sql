-- uses: request_quotes, prepare_listings
WITH asked AS (
    SELECT unnest(['company', 'model']) AS encoder, unnest([company, model]) AS category,
        unnest([company_encoded, model_encoded]) AS encoded, requested_at
    FROM request_quotes
    WHERE recency = 1 AND error IS NULL
), listed AS (
    SELECT unnest(['company', 'model']) AS encoder, unnest([company, model]) AS category
    FROM prepare_listings
)
SELECT encoder, category, count(*) AS requests,
    min(requested_at) AS first_requested, max(requested_at) AS last_requested,
    (SELECT count(*) FROM listed AS l WHERE l.encoder = a.encoder AND l.category = a.category)
        AS clean_listings
FROM asked AS a
WHERE encoded IS NULL
GROUP BY encoder, category
