-- uses: retrain_and_score, test_predictions
WITH calibration AS (
    SELECT list_sort(list(abs(log_price - fitted)))[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM test_predictions
)
SELECT DISTINCT request_id, predicted_price,
    (predicted_price + 1) * exp(-margin) - 1 AS low_price,
    (predicted_price + 1) * exp(margin) - 1 AS high_price
FROM retrain_and_score, calibration
WHERE error IS NULL
