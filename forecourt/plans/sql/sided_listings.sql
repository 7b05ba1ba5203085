-- The listings that can be learned from, with their side, fold and log price.
-- uses: prepare_listings
SELECT *,
    CASE
        WHEN row_number() OVER (ORDER BY md5('42:' || listing_id), listing_id)
            <= (count(*) OVER () + 4) // 5 THEN 'test'
        ELSE 'train'
    END AS side,
    (('0x' || left(md5('fold:' || listing_id), 8))::BIGINT % 5)::INT AS fold,
    ln(1 + price::DOUBLE) AS log_price
FROM prepare_listings
WHERE price >= 0
