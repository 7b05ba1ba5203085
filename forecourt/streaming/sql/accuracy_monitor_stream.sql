-- uses: saved_quotes
WITH fresh AS (
    SELECT DISTINCT update_id, changed_at, price, price - predicted_price AS residual
    FROM saved_quotes
    WHERE feed = 'update' AND recency = 1 AND NOT withdrawn AND len(failed_rules) = 0
        AND price >= 0 AND error IS NULL
)
SELECT to_timestamp((floor(epoch(changed_at) / 86400) - days_back) * 86400) AS period_start,
    count(*) AS updates, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(price) = max(price) THEN (rmse = 0)::DOUBLE
        ELSE 1 - rmse ** 2 / var_pop(price)
    END AS r2,
    avg(residual) AS mean_residual
FROM fresh, range(7) AS r(days_back)
GROUP BY period_start
