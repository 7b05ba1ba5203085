-- uses: ad_versions
WITH starts AS (
    SELECT listing_id, version, changed_at, CASE WHEN live THEN price END AS asked
    FROM ad_versions
    QUALIFY version = 1
        OR asked IS DISTINCT FROM lag(asked) OVER (PARTITION BY listing_id ORDER BY version)
)
SELECT listing_id, (row_number() OVER ad)::INT AS period_no, asked AS price,
    changed_at AS valid_from, lead(changed_at) OVER ad AS valid_to,
    try_cast(asked::HUGEINT - lag(asked) OVER ad AS BIGINT) AS price_change
FROM starts
WINDOW ad AS (PARTITION BY listing_id ORDER BY version)
