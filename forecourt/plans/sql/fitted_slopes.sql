-- The four numeric coefficients, by successive orthogonalisation of the features after removing
-- each fuel's mean. The features must not be collinear.
-- uses: encoded_listings
WITH centred AS (
    SELECT year - avg(year) OVER fuel AS a, kms_driven - avg(kms_driven) OVER fuel AS b,
        company_encoded - avg(company_encoded) OVER fuel AS c,
        model_encoded - avg(model_encoded) OVER fuel AS d,
        log_price - avg(log_price) OVER fuel AS y
    FROM encoded_listings
    WHERE side = 'train'
    WINDOW fuel AS (PARTITION BY fuel_type)
), without_a AS (
    SELECT *, b - a * regr_slope(b, a) OVER () AS b1, c - a * regr_slope(c, a) OVER () AS c1,
        d - a * regr_slope(d, a) OVER () AS d1
    FROM centred
), without_b AS (
    SELECT *, c1 - b1 * regr_slope(c1, b1) OVER () AS c2, d1 - b1 * regr_slope(d1, b1) OVER () AS d2
    FROM without_a
), without_c AS (
    SELECT *, d2 - c2 * regr_slope(d2, c2) OVER () AS d3 FROM without_b
), with_d AS (
    SELECT *, regr_slope(y, d3) OVER () AS per_model FROM without_c
), with_c AS (
    SELECT *, regr_slope(y - per_model * d, c2) OVER () AS per_company FROM with_d
), with_b AS (
    SELECT *, regr_slope(y - per_model * d - per_company * c, b1) OVER () AS per_km FROM with_c
)
SELECT regr_slope(y - per_model * d - per_company * c - per_km * b, a) AS per_year,
    max(per_km) AS per_km, max(per_company) AS per_company, max(per_model) AS per_model
FROM with_b
