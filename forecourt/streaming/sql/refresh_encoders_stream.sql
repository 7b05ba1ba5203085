-- uses: merge_listing_updates
WITH live AS (
    SELECT *, avg(price) OVER () AS global_mean FROM merge_listing_updates WHERE price >= 0
)
SELECT encoder, category, count(*) AS listings,
    (sum(price) + 10 * global_mean) / (count(*) + 10) AS encoded, global_mean
FROM live UNPIVOT (category FOR encoder IN (company, model))
GROUP BY encoder, category, global_mean
