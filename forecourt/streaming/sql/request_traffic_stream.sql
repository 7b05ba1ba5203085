-- uses: request_quotes
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
    count(*) AS requests, count(error) AS rejected,
    count(*) FILTER (low_confidence) AS low_confidence_quotes,
    count(*) FILTER (error IS NULL AND company_encoded + model_encoded IS NULL) AS fallback_quotes,
    avg(predicted_price) AS mean_price
FROM request_quotes
WHERE recency = 1
GROUP BY hour_start
