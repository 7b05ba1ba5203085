-- uses: encoded_listings
WITH long AS (
    SELECT listing_id, unnest([1, 2, 3, 4, 5]) AS place,
        unnest(['year', 'kms_driven', 'company_encoded', 'model_encoded', 'log_price']) AS variable,
        unnest([year, kms_driven, company_encoded, model_encoded, log_price]) AS value
    FROM encoded_listings
    WHERE side = 'train'
)
SELECT a.variable AS first_variable, b.variable AS second_variable,
    corr(a.value, b.value) AS correlation, count(*) AS train_rows
FROM long AS a JOIN long AS b ON a.listing_id = b.listing_id AND a.place < b.place
GROUP BY ALL
