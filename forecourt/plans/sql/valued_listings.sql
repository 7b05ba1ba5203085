-- The clean listings with the current model's answer.
-- uses: saved_quotes
SELECT *, CASE WHEN predicted_price > 0 THEN price / predicted_price END AS price_ratio
FROM saved_quotes
WHERE feed = 'scraped' AND len(failed_rules) = 0 AND recency = 1
