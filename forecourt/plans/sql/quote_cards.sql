-- uses: score_requests
SELECT request_id,
    format('₹{:,}', round_even(predicted_price, 0)::HUGEINT) AS price_text,
    format('{} {} · {} · {:,} km · {}', company, model, year, kms_driven, fuel_type) AS summary,
    low_confidence,
    CASE WHEN low_confidence THEN
        'This estimate rests on few listings of this maker. Treat it as a rough guide only.'
    END AS warning
FROM score_requests
WHERE error IS NULL
