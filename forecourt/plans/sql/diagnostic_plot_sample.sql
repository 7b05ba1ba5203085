-- uses: test_predictions
SELECT listing_id, company, price, predicted_price,
    count(*) OVER maker / least(count(*) OVER maker, 50) AS weight
FROM test_predictions
WINDOW maker AS (PARTITION BY company)
QUALIFY row_number() OVER (maker ORDER BY md5('plot:' || listing_id), listing_id) <= 50
