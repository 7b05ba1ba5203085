WITH overall AS (
    SELECT avg(price) AS mean_price, avg(kms_driven) AS mean_kms FROM trusted_listings
), companies AS (
    SELECT company, sum(price) AS total, count(price) AS size FROM trusted_listings GROUP BY 1
), years AS (
    SELECT year, sum(kms_driven) AS total, count(kms_driven) AS size
    FROM trusted_listings GROUP BY 1
), fuels AS (
    SELECT fuel_type, sum(kms_driven) AS total, count(kms_driven) AS size
    FROM trusted_listings GROUP BY 1
)
SELECT r.*,
    coalesce((c.total + 10 * mean_price) / (c.size + 10), mean_price) AS company_encoded,
    coalesce((y.total + 10 * mean_kms) / (y.size + 10), mean_kms) AS year_encoded,
    coalesce((f.total + 10 * mean_kms) / (f.size + 10), mean_kms) AS fuel_type_encoded
FROM overall, valuation_requests AS r
LEFT JOIN companies AS c USING (company)
LEFT JOIN years AS y USING (year)
LEFT JOIN fuels AS f USING (fuel_type)
