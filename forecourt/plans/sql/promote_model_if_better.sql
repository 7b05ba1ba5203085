-- uses: saved_quotes, test_predictions
SELECT contender, model_version, count(*) AS test_rows, avg(abs(miss)) AS mae,
    sqrt(avg(miss ** 2)) AS rmse, row_number() OVER (ORDER BY mae, model_version) = 1 AS chosen
FROM (
    SELECT unnest(['new', 'current']) AS contender,
        unnest([q.model_version + 1, q.model_version]) AS model_version,
        unnest([t.residual, t.price - (exp(q.fitted) - 1)]) AS miss
    FROM test_predictions AS t JOIN saved_quotes AS q USING (listing_id)
    WHERE q.feed = 'scraped' AND q.recency = 1
)
GROUP BY contender, model_version
