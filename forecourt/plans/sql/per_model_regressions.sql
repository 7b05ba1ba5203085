-- uses: train_listings
WITH sums AS (
    SELECT company, model, count(*) AS n,
        n * sum(y * y) - sum(y) * sum(y) AS yy,
        n * sum(k * k) - sum(k) * sum(k) AS kk,
        n * sum(y * k) - sum(y) * sum(k) AS yk,
        covar_pop(y, log_price) * n * n AS yp, covar_pop(k, log_price) * n * n AS kp,
        avg(y) AS mean_y, avg(k) AS mean_k, avg(log_price) AS mean_p
    FROM (SELECT *, year::HUGEINT - 2015 AS y, kms_driven::HUGEINT - 40000 AS k FROM train_listings)
    WHERE company IS NOT NULL AND model IS NOT NULL
    GROUP BY company, model
    HAVING n >= 10
), slopes AS (
    SELECT *, (yp * kk - kp * yk) / nullif(yy * kk - yk * yk, 0) AS per_year,
        (kp * yy - yp * yk) / nullif(yy * kk - yk * yk, 0) AS per_km
    FROM sums
)
SELECT company, model, n AS train_rows,
    exp(mean_p - per_year * mean_y - per_km * mean_k) - 1 AS base_price,
    exp(-per_year) AS year_factor, exp(10000 * per_km) AS kms_factor
FROM slopes
