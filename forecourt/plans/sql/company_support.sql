-- uses: train_listings, low_confidence_companies
SELECT company, company IN (FROM low_confidence_companies) AS low_confidence,
    count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows,
    train_rows / (train_rows + 10) AS own_weight,
    train_rows / greatest((SELECT count(*) FROM train_listings), 1) AS train_share,
    train_rows < 10 AS mostly_market
FROM (SELECT company, side FROM sided_listings UNION ALL BY NAME FROM low_confidence_companies)
WHERE company IS NOT NULL
GROUP BY company
