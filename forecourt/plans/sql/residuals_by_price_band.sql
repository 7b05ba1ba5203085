-- uses: test_predictions
SELECT least(greatest(floor(predicted_price / 100000), 0), 50)::BIGINT * 100000 AS band_start,
    count(*) AS listings, avg(predicted_price) AS mean_predicted, avg(residual) AS mean_residual,
    list(residual ORDER BY residual)[(count(*) + 9) // 10] AS residual_p10,
    list(residual ORDER BY residual)[(count(*) + 1) // 2] AS residual_p50,
    list(residual ORDER BY residual)[(9 * count(*) + 9) // 10] AS residual_p90,
    count(*) FILTER (residual > 0) AS underestimates
FROM test_predictions
GROUP BY band_start
