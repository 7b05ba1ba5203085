-- uses: fit_target_encoders
SELECT model, company, count(*) OVER (PARTITION BY model) AS companies, count(*) AS train_rows,
    avg(price) AS mean_price, encoded, avg(price) / nullif(encoded, 0) AS price_ratio
FROM train_listings JOIN fit_target_encoders ON encoder = 'model' AND category = model
WHERE company IS NOT NULL
GROUP BY model, company, encoded
QUALIFY companies >= 2
