-- uses: request_quotes
WITH served AS (
    SELECT * FROM request_quotes
    WHERE saved_at <= requested_at
    QUALIFY model_version = max(model_version) OVER (PARTITION BY request_id)
)
SELECT request_id, model_version,
    CASE WHEN model_version IS NULL THEN 'no_model' ELSE error END AS error, predicted_price
FROM (SELECT DISTINCT request_id FROM valuation_requests) LEFT JOIN served USING (request_id)
