-- uses: test_predictions
WITH variants AS (
    SELECT 'plain' AS variant, 1::DOUBLE AS factor
    UNION ALL
    SELECT 'corrected', avg(exp(log_price - fitted)) FROM predicted_listings WHERE side = 'train'
)
SELECT variant, factor, count(*) AS test_rows, avg(price) AS mean_price,
    avg(guess) AS mean_predicted, avg(abs(price - guess)) AS mae,
    sqrt(avg((price - guess) ** 2)) AS rmse
FROM (SELECT *, factor * exp(fitted) - 1 AS guess FROM test_predictions, variants)
GROUP BY variant, factor
