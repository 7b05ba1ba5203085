-- uses: scraped_ads
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY company, model) AS in_company,
        count(*) OVER (PARTITION BY model) AS overall
    FROM scraped_ads
    WHERE reason IS NULL
)
SELECT grouping(company) = 1 AS is_total, company, count(*) AS listings,
    count(DISTINCT title) AS titles, count(DISTINCT name) AS names, count(DISTINCT model) AS models,
    CASE
        WHEN is_total THEN count(model) FILTER (overall = 1)
        ELSE count(model) FILTER (in_company = 1)
    END AS single_use_models
FROM counted
GROUP BY ROLLUP (company)
