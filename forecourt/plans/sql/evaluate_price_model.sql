-- uses: test_predictions
SELECT count(*) AS test_rows, avg(abs(residual)) AS mae, avg(residual ** 2) AS mse,
    sqrt(mse) AS rmse, 1 - mse / var_pop(price) AS r2
FROM test_predictions
