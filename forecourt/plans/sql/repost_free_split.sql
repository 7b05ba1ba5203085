-- uses: prepare_listings
WITH digested AS (
    SELECT listing_id,
        md5(array_to_string(list_transform(
            [r.name, r.company, r.year, r.price, r.kms_driven, r.fuel_type],
            lambda field: coalesce(length(field) || ' ' || field, '-')
        ), '')) AS ad
    FROM prepare_listings AS p JOIN raw_listings AS r USING (listing_id)
    WHERE p.price >= 0
)
SELECT listing_id, ad,
    CASE
        WHEN dense_rank() OVER (ORDER BY md5('42:' || ad))
            <= (count(DISTINCT ad) OVER () + 4) // 5 THEN 'test'
        ELSE 'train'
    END AS side
FROM digested
