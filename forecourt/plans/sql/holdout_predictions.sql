-- uses: test_predictions
SELECT listing_id, price, predicted_price, residual,
    min(least(price, predicted_price)) OVER () AS axis_min,
    max(greatest(price, predicted_price)) OVER () AS axis_max
FROM test_predictions
