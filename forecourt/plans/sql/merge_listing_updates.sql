-- uses: ad_versions
SELECT listing_id, name, company, year, price, kms_driven, fuel_type, model, update_id, changed_at
FROM ad_versions
QUALIFY version = max(version) OVER (PARTITION BY listing_id) AND live
