-- uses: scraped_ads
WITH rules(step, reason) AS (
    VALUES (1, 'invalid_year'), (2, 'ask_for_price'), (3, 'invalid_price'),
        (4, 'invalid_kms'), (5, 'missing_fuel_type'), (6, 'rare_fuel_type')
), drops AS (
    SELECT step, reason, count(listing_id) AS rows_dropped
    FROM rules LEFT JOIN scraped_ads USING (reason)
    GROUP BY ALL
), remaining AS (
    SELECT *,
        ((SELECT count(*) FROM scraped_ads) - sum(rows_dropped) OVER (ORDER BY step))::BIGINT
            AS rows_out
    FROM drops
)
SELECT step, reason, rows_out + rows_dropped AS rows_in, rows_dropped, rows_out FROM remaining
