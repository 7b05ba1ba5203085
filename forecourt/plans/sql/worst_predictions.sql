-- uses: test_predictions
SELECT (row_number() OVER worst)::INT AS place, listing_id, r.name AS title, t.price,
    predicted_price,
    sum(residual ** 2) OVER worst / nullif(sum(residual ** 2) OVER (), 0) AS cumulative_share
FROM test_predictions AS t JOIN raw_listings AS r USING (listing_id)
WINDOW worst AS (ORDER BY abs(residual) DESC, listing_id)
QUALIFY place <= 100
