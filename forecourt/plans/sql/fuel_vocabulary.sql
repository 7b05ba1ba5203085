-- uses: train_listings
SELECT fuel_type, (row_number() OVER (ORDER BY fuel_type))::INT AS position,
    'fuel_' || fuel_type AS feature, count(*) AS train_rows
FROM train_listings
GROUP BY fuel_type
