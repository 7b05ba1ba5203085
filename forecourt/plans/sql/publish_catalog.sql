-- uses: prepare_listings
SELECT company, (row_number() OVER (ORDER BY company))::INT AS position,
    list(DISTINCT model ORDER BY model) AS models
FROM prepare_listings
WHERE company IS NOT NULL AND model IS NOT NULL
GROUP BY company
