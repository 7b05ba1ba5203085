-- uses: request_quotes, prepare_listings
SELECT request_id, predicted_price, count(l.price) AS peers,
    count(*) FILTER (l.price < predicted_price) AS cheaper_peers,
    cheaper_peers / nullif(peers, 0) AS share_cheaper,
    median(l.price::DOUBLE) AS median_price
FROM request_quotes AS q
LEFT JOIN (FROM prepare_listings WHERE price > 0) AS l USING (company, model, year)
WHERE recency = 1 AND error IS NULL
GROUP BY request_id, predicted_price
