-- uses: sided_listings
WITH scaled AS (
    SELECT unnest(['rupees', 'log']) AS scale, unnest([price, log_price]) AS value
    FROM sided_listings
)
SELECT scale, count(*) AS listings, avg(value) AS mean, min(value) AS minimum,
    median(value) AS median, max(value) AS maximum, stddev_pop(value) AS std_dev,
    avg(deviation ** 3) / nullif(std_dev, 0) ** 3 AS skew
FROM (SELECT *, value - avg(value) OVER (PARTITION BY scale) AS deviation FROM scaled)
GROUP BY scale
