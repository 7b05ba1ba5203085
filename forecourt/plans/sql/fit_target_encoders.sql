-- uses: train_listings
SELECT encoder, category, count(*) AS train_rows, avg(price) AS mean_price,
    (sum(price) + 10 * global_mean) / (count(*) + 10) AS encoded,
    global_mean
FROM (
    SELECT unnest(['company', 'model']) AS encoder, unnest([company, model]) AS category, price,
        (SELECT avg(price) FROM train_listings) AS global_mean
    FROM train_listings
)
WHERE category IS NOT NULL
GROUP BY encoder, category, global_mean
