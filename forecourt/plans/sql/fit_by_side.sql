-- uses: predicted_listings
SELECT side, scale, count(*) AS listings, avg(abs(actual - predicted)) AS mae,
    sqrt(avg((actual - predicted) ** 2)) AS rmse, 1 - rmse ** 2 / var_pop(actual) AS r2
FROM (
    SELECT side, unnest(['log', 'rupees']) AS scale, unnest([log_price, price]) AS actual,
        unnest([fitted, predicted_price]) AS predicted
    FROM predicted_listings
)
GROUP BY side, scale
