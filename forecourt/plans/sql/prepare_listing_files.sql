-- uses: check_listing_files
SELECT file_id, record_no, name, company, year, price, kms_driven, fuel_type, model
FROM judged_ads JOIN check_listing_files USING (file_id)
WHERE verdict = 'accepted' AND reason IS NULL
