-- uses: test_predictions, low_confidence_companies
SELECT company, count(*) AS test_rows, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(price) = max(price) THEN (rmse = 0)::DOUBLE
        ELSE 1 - rmse ** 2 / var_pop(price)
    END AS r2,
    avg(residual) AS mean_residual,
    coalesce(company IN (FROM low_confidence_companies), false) AS low_confidence
FROM test_predictions
GROUP BY company
