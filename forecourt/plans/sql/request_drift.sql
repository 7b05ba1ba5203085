-- uses: train_listings
WITH cars AS (
    SELECT DISTINCT *, date_trunc('week', make_timestamp(epoch_us(requested_at)))::DATE AS week
    FROM valuation_requests
    UNION ALL BY NAME SELECT company, model, year, kms_driven, fuel_type FROM train_listings
), binned AS (
    SELECT week, unnest(['company', 'model', 'year', 'kms_driven', 'fuel_type']) AS feature,
        unnest([
            company, model, year::VARCHAR,
            CASE WHEN kms_driven IS NOT NULL THEN
                least(greatest(floor(kms_driven / 10000), -1), 30)::INT::VARCHAR
            END,
            fuel_type
        ]) AS bin
    FROM cars
), counts AS (
    SELECT week_start, feature, bin, count(week) AS asked, count(*) - count(week) AS trained
    FROM (SELECT DISTINCT week AS week_start FROM cars WHERE week IS NOT NULL)
    JOIN binned ON week = week_start OR week IS NULL
    GROUP BY ALL
), shares AS (
    SELECT *, (asked::DOUBLE + 0.5) / sum(asked + 0.5) OVER side AS p,
        (trained::DOUBLE + 0.5) / sum(trained + 0.5) OVER side AS q
    FROM counts
    WINDOW side AS (PARTITION BY week_start, feature)
)
SELECT week_start, feature, sum(asked)::BIGINT AS requests, count(*) AS bins,
    sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
