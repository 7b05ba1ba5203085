-- Both sides of the split with the encodings of the train side.
-- uses: fit_target_encoders
SELECT l.*,
    coalesce(c.encoded, (SELECT avg(price) FROM train_listings)) AS company_encoded,
    coalesce(m.encoded, (SELECT avg(price) FROM train_listings)) AS model_encoded
FROM sided_listings AS l
LEFT JOIN fit_target_encoders AS c ON c.encoder = 'company' AND c.category = l.company
LEFT JOIN fit_target_encoders AS m ON m.encoder = 'model' AND m.category = l.model
