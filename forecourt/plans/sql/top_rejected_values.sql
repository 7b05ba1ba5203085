-- uses: scraped_ads
SELECT reason,
    (row_number() OVER (rule ORDER BY listings DESC, raw_value NULLS FIRST))::INT AS place,
    raw_value, listings, listings / sum(listings) OVER rule AS share
FROM (
    SELECT reason,
        CASE reason
            WHEN 'invalid_year' THEN raw_year
            WHEN 'invalid_price' THEN raw_price
            ELSE raw_kms
        END AS raw_value,
        count(*) AS listings
    FROM scraped_ads
    WHERE reason IN ('invalid_year', 'invalid_price', 'invalid_kms')
    GROUP BY ALL
)
WINDOW rule AS (PARTITION BY reason)
QUALIFY place <= 20
