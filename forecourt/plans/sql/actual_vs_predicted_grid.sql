-- uses: holdout_predictions
SELECT least(floor((price - axis_min) / (axis_max - axis_min) * 100), 99)::INT AS actual_bin,
    least(floor((predicted_price - axis_min) / (axis_max - axis_min) * 100), 99)::INT
        AS predicted_bin,
    count(*) AS listings
FROM holdout_predictions
GROUP BY ALL
