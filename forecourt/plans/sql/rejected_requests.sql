WITH checked AS (
    SELECT DISTINCT request_id, fuel_types,
        list_filter([
            CASE WHEN coalesce(company, '') = '' THEN 'invalid_company' END,
            CASE WHEN coalesce(model, '') = '' THEN 'invalid_model' END,
            CASE WHEN (year BETWEEN 1990 AND 2026) IS NOT TRUE THEN 'invalid_year' END,
            CASE WHEN (kms_driven BETWEEN 0 AND 1000000) IS NOT TRUE THEN 'invalid_kms' END,
            CASE WHEN list_contains(fuel_types, fuel_type) IS NOT TRUE THEN 'invalid_fuel_type' END
        ], lambda failure: failure IS NOT NULL) AS failed_checks
    FROM valuation_requests,
        (SELECT arg_max(fuel_types, model_version) AS fuel_types FROM saved_models)
)
SELECT request_id, failed_checks[1] AS error, failed_checks,
    CASE failed_checks[1]
        WHEN 'invalid_company' THEN 'company is required'
        WHEN 'invalid_model' THEN 'model is required'
        WHEN 'invalid_year' THEN 'year has to be from 1990 to 2026'
        WHEN 'invalid_kms' THEN 'kms_driven has to be from 0 to 1000000'
        ELSE 'fuel_type has to be one of: ' || array_to_string(list_sort(fuel_types), ', ')
    END AS message
FROM checked
WHERE len(failed_checks) > 0
