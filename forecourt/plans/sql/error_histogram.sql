-- uses: test_predictions
WITH bins AS (
    SELECT bin::INT AS bin, low + bin * (high - low) / 30 AS lower_edge,
        low + (bin + 1) * (high - low) / 30 AS upper_edge
    FROM (SELECT min(residual) AS low, max(residual) AS high FROM test_predictions),
        range(30) r(bin)
)
SELECT bins.*, count(residual) AS listings
FROM bins
LEFT JOIN test_predictions ON residual >= lower_edge AND (residual < upper_edge OR bin = 29)
GROUP BY ALL
