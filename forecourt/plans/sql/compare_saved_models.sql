-- uses: saved_quotes
SELECT model_version, count(*) AS listings, avg(abs(price - guess)) AS mae,
    sqrt(avg((price - guess) ** 2)) AS rmse, 1 - rmse ** 2 / var_pop(price) AS r2,
    1 - avg((log_price - fitted) ** 2) / var_pop(log_price) AS r2_log,
    (row_number() OVER (ORDER BY mae, model_version DESC))::INT AS place
FROM (
    SELECT *, exp(fitted) - 1 AS guess, ln(1 + price::DOUBLE) AS log_price
    FROM saved_quotes
    WHERE feed = 'scraped' AND len(failed_rules) = 0 AND price >= 0
)
GROUP BY model_version
