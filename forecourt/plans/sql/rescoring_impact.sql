-- uses: request_quotes
SELECT company, count(new + old) AS both_valid,
    count(*) FILTER (old IS NULL) AS only_new, count(*) FILTER (new IS NULL) AS only_old,
    avg(old) FILTER (new IS NOT NULL) AS mean_old_price,
    avg(new) FILTER (old IS NOT NULL) AS mean_new_price,
    count(*) FILTER (abs(new - old) > abs(old) / 10) AS big_moves
FROM (
    SELECT a.company, a.predicted_price AS new, b.predicted_price AS old
    FROM request_quotes AS a JOIN request_quotes AS b USING (request_id)
    WHERE a.recency = 1 AND b.recency = 2
)
WHERE coalesce(new, old) IS NOT NULL
GROUP BY company
